"""Association-rule jobs over the transactions of cleaned listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.operators import features as fops
from bazaarlens.operators import rules as ops
from bazaarlens.plans.features import levelled_listings
from bazaarlens.session import fresh_path, write_and_reload, write_table
from bazaarlens.sources.csv import read_csv, write_csv

RULES_CSV_SCHEMA = "antecedent string, consequent string, confidence double, lift double, support double"


def transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of the cleaned listings, written once so mining reads files, not the plan."""
    return write_and_reload(fops.transactions(levelled_listings(spark, data_dir)), "transactions")


def mined(spark: SparkSession, data_dir: str) -> ops.Mined:
    return ops.mine(transactions_table(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets found in at least 5% of listing transactions, with their frequency."""
    return mined(spark, data_dir).itemsets


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-consequent rules with support >= 0.05 and confidence >= 0.5."""
    return mined(spark, data_dir).rules


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty strongest rules by support, by confidence and by lift."""
    return ops.top_rules(association_rules(spark, data_dir))


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rules and the range of their support, confidence and lift."""
    return ops.rule_summary(association_rules(spark, data_dir))


def rule_metric_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and mean lift on a 20 x 20 support-by-confidence grid."""
    return ops.rule_metric_grid(association_rules(spark, data_dir))


def export_rules(rules: DataFrame) -> str:
    """Write rules as CSV (header, arrays as JSON text) to a fresh folder; return its path."""
    path = fresh_path(rules.sparkSession, "rules_csv")
    write_csv(rules, path)
    return path


def rules_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rules as CSV and read them back as text and numbers."""
    path = export_rules(association_rules(spark, data_dir))
    return read_csv(spark, path, RULES_CSV_SCHEMA)


def association_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, discretise, mine and export: the whole rule job in one run.

    Also writes a one-row table with the rule count and metric ranges.
    """
    rules = write_and_reload(association_rules(spark, data_dir), "rules")
    export_rules(rules)
    write_table(ops.rule_summary(rules), "rule_mining_summary")
    return rules
