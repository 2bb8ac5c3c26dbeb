"""Fill-in-the-middle examples against a plain Python version."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from bazaarlens.llm import infill


def _expected(key, text, percent=90, suffix_first=20):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _found(df):
    return [(r.doc_id, r.text, tuple(r.infill)) for r in df.select("doc_id", "text", "infill").collect()]


def test_examples_match_a_plain_version_and_can_be_undone(spark, odd_docs, odd_texts):
    # Made-up texts with marks, parts of marks at every cut, signs outside the basic plane and regex signs.
    tricky = ["a<P>b", "<S<S<S<", "<<<<P", "M>S>P>" * 5, "😀é́😀 x😀", "$1 \\2 (a|b)* \\E\\Q $", "\r\n \u0085\x00z", "abc", "<"]
    rows = [(1000 * k + i, t) for k in range(12) for i, t in enumerate(tricky)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    made = infill.with_infill(docs)
    found = _found(made)
    assert Counter((i, t) for i, t, _ in found) == Counter(odd_texts + rows)
    for key, text, example in found:
        assert example == _expected(key, text)
    assert {e[1] for *_, e in found} == {"plain", "psm", "spm"}
    again = infill.restored(F.col("infill.output"), F.col("infill.form"))
    assert made.where(again != F.coalesce("text", F.lit(""))).count() == 0


def test_a_text_of_many_units_needs_no_deep_stack(spark):
    docs = spark.createDataFrame([(i, "ab, " * 400_000) for i in range(3)], "doc_id long, text string")
    for key, text, example in _found(infill.with_infill(docs)):
        assert example == _expected(key, text)


def test_shares_and_clashing_columns(odd_docs, no_docs):
    docs = odd_docs.withColumn("infill", F.lit(1)).withColumn("parts", F.lit("p")).withColumn("row", F.lit("r"))
    made = infill.with_infill(docs, percent=100, suffix_first_percent=100)
    assert made.columns == [*odd_docs.columns, "parts", "row", "infill"]
    assert {r.form for r in made.select("infill.form").collect()} == {"plain", "spm"}
    assert infill.with_infill(odd_docs, percent=0).where("infill.form != 'plain'").count() == 0
    assert infill.with_infill(no_docs).count() == 0
