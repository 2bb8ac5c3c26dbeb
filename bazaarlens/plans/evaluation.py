"""Evaluation jobs on a rule-based stand-in predictor.

The stand-in predicts a listing's score as 10 x weekly sales + 25 x rating +
30, a transparent baseline against which the metric code itself can be
checked on every listing; the learned models reuse the same metric operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.functions.columns import score_class
from bazaarlens.operators import metrics as ops
from bazaarlens.sources.listings import read_listings


def baseline_score(sales: str = "sales_count_week", rating: str = "rating_average") -> Column:
    """10 x weekly sales + 25 x rating + 30, missing values as 0."""
    return (
        F.lit(10) * F.coalesce(F.col(sales), F.lit(0))
        + F.lit(25.0) * F.coalesce(F.col(rating), F.lit(0.0))
        + F.lit(30.0)
    )


def baseline_predictions(listings: DataFrame) -> DataFrame:
    """(_id, score, p) for listings with a score."""
    return listings.where(F.col("_score").isNotNull()).select("_id", F.col("_score").alias("score"), baseline_score().alias("p"))


def baseline_class_predictions(listings: DataFrame) -> DataFrame:
    """(label, prediction): score classes of the actual and the baseline score."""
    base = baseline_predictions(listings)
    return base.select(score_class("score").alias("label"), score_class("p").alias("prediction"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and explained variance of the baseline score, per split (_id % 5 = 0 is test)."""
    base = baseline_predictions(read_listings(spark, data_dir))
    pred = base.select(
        F.when(F.col("_id") % 5 == 0, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.col("score").alias("label"),
        F.col("p").alias("prediction"),
    )
    return ops.regression_metrics(pred)


_BASELINE_SQL = """
WITH base AS (
    SELECT _id, _score AS score,
           10 * coalesce(sales_count_week, 0) + CAST(25 AS DOUBLE) * coalesce(rating_average, 0) + CAST(30 AS DOUBLE) AS p
    FROM listings WHERE _score IS NOT NULL)
, cls AS (
    SELECT CASE WHEN score < 150 THEN 0 WHEN score < 300 THEN 1 ELSE 2 END AS label,
           CASE WHEN p < 150 THEN 0 WHEN p < 300 THEN 1 ELSE 2 END AS prediction FROM base)
, counts AS (SELECT label, prediction, count(*) AS "rows" FROM cls GROUP BY label, prediction)
, classes AS (SELECT CAST(range AS INTEGER) AS class FROM range(0, 3))
, per_class AS (
    SELECT class,
           coalesce((SELECT sum("rows") FROM counts WHERE label = class AND prediction = class), 0) AS tp,
           coalesce((SELECT sum("rows") FROM counts WHERE prediction = class), 0) AS predicted,
           coalesce((SELECT sum("rows") FROM counts WHERE label = class), 0) AS actual
    FROM classes)
"""

REGRESSION_METRICS_SQL = _BASELINE_SQL + """
, split AS (SELECT CASE WHEN _id % 5 = 0 THEN 'test' ELSE 'train' END AS split, score AS label, p AS prediction FROM base)
SELECT split, count(*) AS "rows", avg((label - prediction) * (label - prediction)) AS mse,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       CASE WHEN var_pop(label) <> 0 THEN 1 - avg((label - prediction) * (label - prediction)) / var_pop(label) END AS r2
FROM split GROUP BY split
"""


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings whose baseline class equals their score class."""
    return ops.accuracy(baseline_class_predictions(read_listings(spark, data_dir)))


CLASSIFICATION_ACCURACY_SQL = _BASELINE_SQL + """
SELECT count(*) AS "rows", count(*) FILTER (WHERE label = prediction) AS correct,
       coalesce(CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / NULLIF(count(*), 0), 0) AS accuracy
FROM cls
"""


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.confusion_counts(baseline_class_predictions(read_listings(spark, data_dir)))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (actual class, baseline class) pair that occurs, sorted."""
    return _counts(spark, data_dir).orderBy("label", "prediction")


CONFUSION_COUNTS_SQL = _BASELINE_SQL + 'SELECT label, prediction, "rows" FROM counts ORDER BY label, prediction'


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled 3 x 3 confusion matrix of the baseline classes."""
    return ops.confusion_matrix(_counts(spark, data_dir))


CONFUSION_MATRIX_SQL = _BASELINE_SQL + """
SELECT class AS actual,
       coalesce((SELECT sum("rows") FROM counts WHERE label = class AND prediction = 0), 0)::BIGINT AS pred_0,
       coalesce((SELECT sum("rows") FROM counts WHERE label = class AND prediction = 1), 0)::BIGINT AS pred_1,
       coalesce((SELECT sum("rows") FROM counts WHERE label = class AND prediction = 2), 0)::BIGINT AS pred_2
FROM classes
"""


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each declared score class for the baseline."""
    return ops.class_precision_recall(_counts(spark, data_dir))


CLASS_PRECISION_RECALL_SQL = _BASELINE_SQL + """
SELECT class, tp::BIGINT AS tp, predicted::BIGINT AS predicted, actual::BIGINT AS actual,
       CASE WHEN predicted > 0 THEN CAST(tp AS DOUBLE) / predicted ELSE 0 END AS precision,
       CASE WHEN actual > 0 THEN CAST(tp AS DOUBLE) / actual ELSE 0 END AS recall
FROM per_class
"""


def macro_micro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro and micro precision, recall and F1 of the baseline classes."""
    return ops.macro_micro_metrics(_counts(spark, data_dir))


MACRO_MICRO_METRICS_SQL = _BASELINE_SQL + """
, pr AS (
    SELECT CASE WHEN predicted > 0 THEN CAST(tp AS DOUBLE) / predicted ELSE 0 END AS precision,
           CASE WHEN actual > 0 THEN CAST(tp AS DOUBLE) / actual ELSE 0 END AS recall, tp FROM per_class)
, m AS (SELECT avg(precision) AS P, avg(recall) AS R, sum(tp) AS tp, (SELECT sum("rows") FROM counts) AS n FROM pr)
, v AS (SELECT coalesce(CAST(tp AS DOUBLE) / NULLIF(n, 0), 0) AS acc, P, R,
               CASE WHEN P + R > 0 THEN 2 * P * R / (P + R) ELSE 0 END AS f1 FROM m)
SELECT 'accuracy' AS metric, acc AS value FROM v
UNION ALL SELECT 'macro_precision', P FROM v
UNION ALL SELECT 'macro_recall', R FROM v
UNION ALL SELECT 'macro_f1', f1 FROM v
UNION ALL SELECT 'micro_precision', acc FROM v
UNION ALL SELECT 'micro_recall', acc FROM v
UNION ALL SELECT 'micro_f1', acc FROM v
"""
