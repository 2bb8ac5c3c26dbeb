"""Fill-in-the-middle examples: a text cut into prefix, middle and suffix, reordered for training.

A text is a sequence of units, each a run of ASCII letters or one other
character. ``regexp_count`` gives their number. The two cuts then go into a
pattern of the row's own, whose possessive groups ``unit{a}+`` and
``unit{b-a}+`` capture prefix, middle and suffix in one match. Possessive
groups never backtrack, so the work grows with the text and not with its square.
All of it runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = r"[A-Za-z]+|[^A-Za-z]"
_UNIT = r"(?:[A-Za-z]++|[^A-Za-z])"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# How a text is rebuilt from each order: the pattern's groups, as they follow the three marks.
_REBUILD = {
    "psm": (rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2"),
    "spm": (rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1"),
}


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers of 32 bits from the SHA-256 of ``seed:key``; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def with_infill(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    into: str = "infill",
) -> DataFrame:
    """``docs`` with a struct ``into``: units, form, prefix_chars, middle_chars, output.

    Both cuts fall between units and are drawn from ``key``, so a rerun gives
    the same examples. ``percent`` of the texts are reordered, and
    ``suffix_first_percent`` of these start with the suffix (form ``spm``, else
    ``psm``). The others stay as they are (form ``plain``, lengths null): so do
    empty texts, null ones (as empty) and texts that hold one of the marks,
    which could not be told apart afterwards. An existing column ``into`` is
    replaced; all others and repeated rows are kept.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    h = draws(F.col(key), seed)
    drawn = docs.select(F.struct(*docs.columns).alias("row"), whole.alias("whole"), *(x.alias(f"h{i}") for i, x in enumerate(h)))
    counted = drawn.withColumn("units", F.regexp_count("whole", F.lit(UNITS)).cast("long"))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("whole", F.lit(mark))
    form = (
        F.when((F.col("units") == 0) | marked | (F.col("h2") % 100 >= percent), "plain")
        .when(F.col("h3") % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    one, other = F.col("h0") % (F.col("units") + 1), F.col("h1") % (F.col("units") + 1)
    cut = counted.select("row", "whole", "units", form.alias("form"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    pattern = F.format_string(rf"(?s)\A({_UNIT}{{%d}}+)({_UNIT}{{%d}}+)(.*)\z", "a", F.col("b") - F.col("a"))
    # The text holds no mark, so a mark can part the three groups.
    parts = F.split(F.regexp_replace("whole", pattern, F.lit(f"$1{MIDDLE}$2{MIDDLE}$3")), MIDDLE, -1)
    matched = cut.select("row", "whole", "units", "form", F.when(F.col("form") != "plain", parts).alias("parts"))
    prefix, middle, suffix = (F.col("parts")[i] for i in range(3))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("whole"))
    )
    example = F.struct(
        "units",
        "form",
        F.length(prefix).cast("long").alias("prefix_chars"),
        F.length(middle).cast("long").alias("middle_chars"),
        output.alias("output"),
    )
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c != into]
    return matched.select(*kept, example.alias(into))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    rebuilt = output
    for name, (pattern, order) in _REBUILD.items():
        rebuilt = F.when(form == name, F.regexp_replace(output, F.lit(pattern), F.lit(order))).otherwise(rebuilt)
    return rebuilt
