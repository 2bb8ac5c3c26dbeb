"""Comparisons between vendors, and the repeats that an export holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.columns import has_photo, has_video
from bazaarlens.session import write_and_reload

# Arabic yeh and kaf, and the Persian letters that stand for them here.
ARABIC_LETTERS, PERSIAN_LETTERS = "يك", "یک"
# White space and the zero-width non-joiner, which part the words of a title.
WORD_GAPS = r"[\s\p{Z}\x{200C}]+"
# Rows a word must be on to be reported, and scores a mean must rest on to be compared.
LEAST_LISTINGS = 10
# Width of a price band as a share of the price, by which a product's offers are ranked in parts.
PRICE_BAND = 0.02


def product_key(title: str | Column) -> Column:
    """A title in lower case with Persian letters and single spaces; spelling variants share it."""
    letters = F.translate(F.lower(title), ARABIC_LETTERS, PERSIAN_LETTERS)
    return F.trim(F.regexp_replace(letters, WORD_GAPS, " "))


def product_prices(listings: DataFrame) -> DataFrame:
    """Each vendor's lowest price for a product, next to those of the other vendors.

    Only products that two vendors or more offer. ``price_rank`` is 1 plus the
    number of cheaper offers. A popular product is never ordered in one
    task: offers are counted per price, prices are ordered within narrow
    bands, and the bands of a product are few whatever the number of offers.
    """
    priced = listings.where(F.col("price") > 0).select(product_key("name").alias("product"), "vendor_id", "price").where("product != ''")
    offers = write_and_reload(priced.groupBy("product", "vendor_id").agg(F.min("price").alias("price")), "offers")

    band = F.floor(F.log("price") / F.log(F.lit(1 + PRICE_BAND))).alias("band")
    levels = offers.groupBy("product", "price").agg(F.count(F.lit(1)).alias("offers")).select("*", band)
    bands = levels.groupBy("product", "band").agg(F.sum("offers").alias("in_band"))
    cheaper_bands = Window.partitionBy("product").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(
        "product",
        "band",
        F.coalesce(F.sum("in_band").over(cheaper_bands), F.lit(0)).alias("below"),
        F.sum("in_band").over(Window.partitionBy("product")).alias("vendors"),
    ).where("vendors > 1")
    cheaper_prices = Window.partitionBy("product", "band").orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    cheaper = F.col("below") + F.coalesce(F.sum("offers").over(cheaper_prices), F.lit(0))
    levels = write_and_reload(levels.join(bands, ["product", "band"]).withColumn("cheaper", cheaper).drop("band", "below"), "price_levels")

    # The middle offer, or the two middle ones of an even number, counted from 1.
    up_to = F.col("cheaper") + F.col("offers")
    low, high = F.expr("(vendors + 1) div 2"), F.expr("(vendors + 2) div 2")
    middle = (F.min(F.when(up_to >= low, F.col("price"))) + F.min(F.when(up_to >= high, F.col("price")))) / 2
    products = levels.groupBy("product").agg(F.min("price").alias("lowest_price"), middle.alias("median_price"))
    placed = write_and_reload(levels.join(products, "product").drop("offers"), "placed_levels")
    return offers.join(placed, ["product", "price"]).select(
        "product", "vendor_id", "price", "vendors", "lowest_price", "median_price", (F.col("cheaper") + 1).alias("price_rank")
    )


def vendor_market(listings: DataFrame) -> DataFrame:
    """Each vendor's listings in a category against all other vendors' there.

    Rivals' means are the category's totals minus the vendor's own part, so the
    rows of a category are never paired. NULL is a category of its own.
    """
    sold = F.coalesce(F.col("sales_count_week"), F.lit(0)).cast("bigint")
    sums = {"score": F.col("_score"), "price": F.col("price")}
    own = listings.groupBy("vendor_id", "categoryId").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(sold).alias("sales"),
        *(F.count(c).alias(f"n_{name}") for name, c in sums.items()),
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(f"sum_{name}") for name, c in sums.items()),
    )
    own = write_and_reload(own, "vendor_categories")
    parts = ["sales", *(f"{kind}_{name}" for name in sums for kind in ("n", "sum"))]
    totals = own.groupBy(F.col("categoryId").alias("category")).agg(*(F.sum(c).alias(f"all_{c}") for c in parts))
    both = own.join(totals, own["categoryId"].eqNullSafe(totals["category"]))

    def mean(name: str) -> Column:
        return F.try_divide(F.col(f"sum_{name}"), F.col(f"n_{name}"))

    def rival_mean(name: str) -> Column:
        return F.try_divide(F.col(f"all_sum_{name}") - F.col(f"sum_{name}"), F.col(f"all_n_{name}") - F.col(f"n_{name}"))

    return both.select(
        "vendor_id",
        "categoryId",
        "listings",
        mean("score").alias("avg_score"),
        rival_mean("score").alias("rival_avg_score"),
        mean("price").alias("avg_price"),
        rival_mean("price").alias("rival_avg_price"),
        F.try_divide(F.col("sales"), F.col("all_sales")).alias("sales_share"),
    )


def repeat_kinds(rows: DataFrame, key: str, changing: Sequence[str]) -> DataFrame:
    """Surplus rows per ``key`` by kind: exact_repeat, recrawl (only ``changing`` columns differ) and conflict.

    Rows are equal when all columns are, NULLs included. A first pass reads only
    the key; whole rows are compared for keys that occur more than once.
    """
    often = write_and_reload(rows.groupBy(key).count().where("count > 1").select(key), "repeated_keys")
    again = rows.join(often, key, "left_semi")
    fixed = [c for c in rows.columns if c not in changing]
    distinct = again.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_rows"))
    versions = distinct.groupBy(*fixed).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    keys = versions.groupBy(key).agg(F.sum("_rows").alias("rows"), F.sum("_distinct").alias("distinct"), F.count(F.lit(1)).alias("versions"))
    surplus = {
        "exact_repeat": F.col("rows") - F.col("distinct"),
        "recrawl": F.col("distinct") - F.col("versions"),
        "conflict": F.col("versions") - 1,
    }
    counts = keys.agg(
        *(F.coalesce(F.sum(n), F.lit(0)).alias(f"{kind}_rows") for kind, n in surplus.items()),
        *(F.count_if(n > 0).alias(f"{kind}_keys") for kind, n in surplus.items()),
    )
    items = [F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_rows").alias("surplus_rows"), F.col(f"{kind}_keys").alias("listings")) for kind in surplus]
    return counts.select(F.inline(F.array(*items)))


def vendor_table(listings: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row per ``key`` with the most frequent value of each attribute, its row count and ``conflicts``.

    Ties go to the smallest value; NULL only if there is no other. ``conflicts``
    names the attributes with more than one value. Rows with the same attributes
    are counted first, so a vendor with very many listings is a few rows from there on.
    """
    alike = listings.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("rows"))
    value = {"text": "string", "real": "double", "whole": "bigint"}
    places = {c: {"string": "text", "double": "real"}.get(kind, "whole") for c, kind in listings.dtypes}

    def entry(position: int, name: str) -> Column:
        values = [(F.col(name) if place == places[name] else F.lit(None)).cast(kind).alias(place) for place, kind in value.items()]
        return F.struct(F.lit(position).alias("position"), *values)

    entries = alike.select(key, "rows", F.inline(F.array(*(entry(i, c) for i, c in enumerate(attributes)))))
    counted = entries.groupBy(key, "position", *value).agg(F.sum("rows").alias("rows"))
    known = F.coalesce(*(F.col(v).cast("string") for v in value)).isNotNull()
    settled = counted.groupBy(key, "position").agg(
        F.min(F.when(known, F.struct(-F.col("rows"), *value))).alias("best"),
        F.count_if(known).alias("values"),
        F.sum("rows").alias("rows"),
    )

    def settled_value(position: int, name: str) -> Column:
        return F.max(F.when(F.col("position") == position, F.col(f"best.{places[name]}"))).cast(listings.schema[name].dataType).alias(name)

    names = F.array(*map(F.lit, attributes))
    unsettled = F.array_sort(F.collect_list(F.when(F.col("values") > 1, F.col("position"))))
    return settled.groupBy(key).agg(
        *(settled_value(i, c) for i, c in enumerate(attributes)),
        F.max("rows").alias("listings"),
        F.transform(unsettled, lambda i: F.get(names, i)).alias("conflicts"),
    )


def title_words(listings: DataFrame) -> DataFrame:
    """Words on ten or more scored listings, with their mean score and its gap to the categories' means.

    Scores are summed per word and category before they meet the category
    means, so neither a common word nor a large category gathers in one task.
    """
    scored = listings.where(F.col("name").isNotNull() & F.col("_score").isNotNull())
    usual = scored.groupBy(F.col("categoryId").alias("category")).agg(F.avg("_score").alias("usual"))
    # Written, so that Spark knows its size when it chooses the join.
    usual = write_and_reload(usual, "category_scores")
    words = F.array_distinct(F.split(product_key("name"), " "))
    each = scored.select(F.explode(words).alias("word"), "vendor_id", "categoryId", "_score").where("word != ''")
    sums = each.groupBy("word", "vendor_id", "categoryId").agg(F.count(F.lit(1)).alias("n"), F.sum("_score").alias("score"))
    lift = F.sum(F.col("score") - F.col("n") * F.col("usual")) / F.sum("n")
    return (
        sums.join(usual, sums["categoryId"].eqNullSafe(usual["category"]))
        .groupBy("word")
        .agg(
            F.sum("n").alias("listings"),
            F.count_distinct("vendor_id").alias("vendors"),
            (F.sum("score") / F.sum("n")).alias("avg_score"),
            # Adding zero turns -0.0 into 0.0.
            (F.round(lift, 6) + F.lit(0.0)).alias("score_lift"),
        )
        .where(F.col("listings") >= LEAST_LISTINGS)
    )


def listing_advice(listings: DataFrame) -> DataFrame:
    """For each listing, the feature it lacks that goes with the largest rise of the mean score in its category.

    A rise counts if ten scores or more lie on both sides; ties go to the first name.
    """
    features = {
        "delivery": F.col("has_delivery"),
        "free_shipping": F.col("isFreeShipping"),
        "photo": has_photo(),
        "variation": F.col("has_variation"),
        "video": has_video(),
    }

    def gain(flag: Column) -> Column:
        score = F.col("_score")
        having, lacking = F.when(flag, score), F.when(~flag, score)
        enough = (F.count(having) >= LEAST_LISTINGS) & (F.count(lacking) >= LEAST_LISTINGS)
        return F.when(enough, F.round(F.avg(having) - F.avg(lacking), 6))

    gains = listings.groupBy(F.col("categoryId").alias("category")).agg(*(gain(flag).alias(f"gain_{name}") for name, flag in features.items()))
    # Written, so that Spark knows its size and can split a category that holds most listings.
    gains = write_and_reload(gains, "feature_gains")
    # The smallest entry is the largest gain, and of equal gains the first name.
    offers = [F.when(~flag & (F.col(f"gain_{name}") > 0), F.struct((-F.col(f"gain_{name}")).alias("loss"), F.lit(name).alias("name"))) for name, flag in features.items()]
    return (
        listings.join(gains, listings["categoryId"].eqNullSafe(gains["category"]))
        .select("_id", "vendor_id", F.array_min(F.array(*offers)).alias("best"))
        .select("_id", "vendor_id", F.col("best.name").alias("advice"), (-F.col("best.loss")).alias("expected_gain"))
    )
