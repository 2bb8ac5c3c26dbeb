"""Products whose titles hold nearly the same words, and the cheapest among them.

Two titles match when they share at least 80% of the words in either. Matching
products are counted, not listed: a title of n words loses at most n / 5 of them
to a match, so each title is entered under all its word sets that lack up to so
many. The number of titles under a set, added and subtracted by inclusion and
exclusion, gives the exact number of matches, however many products share the set.

A long title has too many such sets, unless most of it is stock phrases that many
titles share, such as terms of delivery. Its sets are then formed of its own words
only. Other long titles are compared one by one, but only where they share one of
their rarest words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.operators.market import product_key
from bazaarlens.session import write_and_reload

# Titles of up to this many words lose at most two words to a match.
COUNTED_WORDS = 14
# The shortest title that matches one of more than COUNTED_WORDS words.
NEAR_LONG_WORDS = 12
# Longer titles are counted too if they have up to this many words of their own.
OWN_WORDS = 10
# A stock word is in at least this share of the long titles. Their places are bits of one number.
STOCK_SHARE = 0.25
MOST_STOCK_WORDS = 63


def least_shared(n: Column, m: Column) -> Column:
    """The words that titles of n and m words must share: shared / (n + m - shared) >= 4 / 5."""
    return F.ceil((n + m) * 4 / 9).cast("int")


def similar_prices(listings: DataFrame) -> DataFrame:
    """Products with a match: product, lowest_price, matches, cheapest_match and its price.

    A product is the set of a title's words, so word order, case, spacing and
    repeated words do not matter. Of equally cheap matches the first by name counts.
    """
    words = F.array_sort(F.array_distinct(F.split(product_key("name"), " ")))
    # Listings often share their exact title, which then is taken apart once.
    named = listings.where("price > 0").groupBy("name").agg(F.min("price").alias("price"))
    priced = named.select(F.array_join(words, " ").alias("product"), "price")
    lowest = priced.groupBy("product").agg(F.min("price").alias("lowest_price"))
    # ``place`` grows with the price, then the name, so the smallest place is the cheapest match.
    placed = lowest.orderBy("lowest_price", "product").withColumn("place", F.monotonically_increasing_id())
    # Filtered only here: a filter on the titles would run on every listing.
    products = write_and_reload(placed, "products").where("product != ''")
    titles = products.select("place", F.split("product", " ").alias("words")).withColumn("n", F.size("words"))
    short = titles.where(F.col("n") <= COUNTED_WORDS).select("place", "n", F.lit(0).cast("bigint").alias("stock"), F.col("words").alias("own"))
    long = write_and_reload(_with_stock(titles.where(F.col("n") >= NEAR_LONG_WORDS)), "long_titles")
    few = F.size("own") <= OWN_WORDS
    found = _counted(short).unionByName(_counted(long.where(few), longer_than=COUNTED_WORDS)).unionByName(_compared(long.withColumn("few", few)))
    matches = found.groupBy("place").agg(F.sum("matches").cast("bigint").alias("matches"), F.min("cheapest").alias("cheapest")).where("matches > 0")
    cheapest = products.select(F.col("place").alias("cheapest"), F.col("product").alias("cheapest_match"), F.col("lowest_price").alias("cheapest_match_price"))
    return (
        products.join(matches, "place")
        .join(cheapest, "cheapest")
        .select("product", "lowest_price", "matches", "cheapest_match", "cheapest_match_price")
    )


def _with_stock(titles: DataFrame) -> DataFrame:
    """``titles`` with ``stock``, the stock words of each as bits, and ``own``, its other words."""
    each = titles.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("titles"))
    usual = each.where(F.col("titles") >= STOCK_SHARE * titles.count()).orderBy(F.desc("titles"), "word").limit(MOST_STOCK_WORDS)
    stock = [r.word for r in usual.collect()]
    bits = sum((F.when(F.array_contains("words", w), 1 << i).otherwise(0).cast("bigint") for i, w in enumerate(stock)), F.lit(0).cast("bigint"))
    return titles.select("*", bits.alias("stock"), F.array_except("words", F.array(*map(F.lit, stock)).cast("array<string>")).alias("own"))


def word_sets(words: Column, most: Column) -> Column:
    """(size, key) of every set of ``words`` that lacks up to ``most`` of them."""

    def with_next(sets: Column, word: Column) -> Column:
        kept = F.transform(sets, lambda s: F.struct((s.size + 1).alias("size"), s.lost.alias("lost"), F.concat(s.text, F.lit(" "), word).alias("text")))
        left = F.transform(F.filter(sets, lambda s: s.lost < most), lambda s: F.struct(s.size.alias("size"), (s.lost + 1).alias("lost"), s.text.alias("text")))
        return F.concat(kept, left)

    none = F.array(F.struct(F.lit(0).alias("size"), F.lit(0).alias("lost"), F.lit("").alias("text")))
    return F.transform(F.aggregate(words, none, with_next), lambda s: F.struct(s.size.alias("size"), F.unhex(F.md5(s.text)).alias("key")))


def _counted(titles: DataFrame, longer_than: int = 0) -> DataFrame:
    """(place, matches, cheapest) among ``titles``, without forming pairs.

    Only matches with a title of more than ``longer_than`` words count.
    """
    entries = titles.select("place", "n", "stock", F.inline(word_sets(F.col("own"), F.floor(F.col("n") / 5))))
    entries = write_and_reload(entries, "title_word_sets")

    # Per word set, title length and stock words: how many titles hold the set, and the two cheapest.
    bucket = ["key", "n", "stock"]
    counts = entries.groupBy(*bucket).agg(F.count(F.lit(1)).alias("titles"))
    ranked = entries.withColumn("rank", F.row_number().over(Window.partitionBy(*bucket).orderBy("place"))).where("rank <= 2")
    cheap = ranked.groupBy(*bucket).agg(F.min("place").alias("first"), F.max("place").alias("second"))
    holders = write_and_reload(counts.join(cheap, bucket).withColumnsRenamed({"n": "m", "stock": "m_stock"}), "title_set_sizes")

    # Own words that must be shared; with none needed, all titles are under the empty set.
    least = F.greatest(F.lit(0), least_shared(F.col("n"), F.col("m")) - F.bit_count(F.col("stock").bitwiseAND(F.col("m_stock"))))
    size = F.col("size")
    # Titles of the same length and stock words count the title itself.
    others = F.col("titles") - ((F.col("n") == F.col("m")) & (F.col("stock") == F.col("m_stock"))).cast("int")
    # A match that shares more words than needed is under several sets; these factors add up to one for it.
    choices = F.factorial(size - 1) / (F.factorial(F.col("least") - 1) * F.factorial(size - F.col("least")))
    sign = F.when(F.col("least") == 0, 1).when((size - F.col("least")) % 2 == 0, F.round(choices)).otherwise(-F.round(choices)).cast("bigint")
    cheapest = F.when(F.col("first") != F.col("place"), F.col("first")).when(F.col("second") != F.col("place"), F.col("second"))
    return (
        entries.join(holders, "key")
        .where(F.greatest("n", "m") > longer_than)
        .withColumn("least", least)
        .where(((F.col("least") > 0) & (size >= F.col("least"))) | ((F.col("least") == 0) & (size == 0)))
        .groupBy("place")
        .agg(F.sum(sign * others).alias("matches"), F.min(cheapest).alias("cheapest"))
    )


def _compared(titles: DataFrame) -> DataFrame:
    """(place, matches, cheapest) for pairs with a title of over ``COUNTED_WORDS`` words, unless both are ``few``.

    With words in one order, rare ones first, two matching titles share one of
    their first n / 5 + 1 words. Each pair is compared under the first word that
    they share there, and is added up at once.
    """
    each = titles.select("place", "few", F.explode("words").alias("word"))
    common = each.groupBy("word").agg(F.count(F.lit(1)).alias("titles"))
    ordered = each.join(common, "word").groupBy("place", "few").agg(F.array_sort(F.collect_list(F.struct("titles", "word"))).alias("w"))
    n = F.size("w")
    sides = ordered.select("place", "few", n.alias("n"), F.col("w.word").alias("words"), F.slice("w.word", 1, F.floor(n / 5).cast("int") + 1).alias("rare"))
    entries = write_and_reload(sides.withColumn("word", F.explode("rare")), "rare_words")
    pair = (
        (F.col("a.word") == F.col("b.word"))
        & (F.col("a.place") != F.col("b.place"))
        & (F.greatest("a.n", "b.n") > COUNTED_WORDS)
        & (F.get(F.array_intersect("a.rare", "b.rare"), F.lit(0)) == F.col("a.word"))
        & (F.size(F.array_intersect("a.words", "b.words")) >= least_shared(F.col("a.n"), F.col("b.n")))
    )
    many = entries.where("not few")
    pairs = [a.alias("a").join(b.alias("b"), pair).select("a.place", F.col("b.place").alias("other")) for a, b in ((entries, many), (many, entries.where("few")))]
    return pairs[0].unionByName(pairs[1]).groupBy("place").agg(F.count(F.lit(1)).alias("matches"), F.min("other").alias("cheapest"))
