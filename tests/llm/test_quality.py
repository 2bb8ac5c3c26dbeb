"""Quality measures against plain counting, and policies read from the ledger's bits."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from bazaarlens.llm import quality

TEXTS = [
    None,
    "",
    "a b c",
    "one two three four five six one two three four five",
    "same line here\nsame line here\n\n  \nother | line # $\nsame line here",
    "x x x x x x x x x x x x",
    "a b c\x1cd \v e\ff",
    "ONE!! TWO!! THREE!! FOUR!!",
]


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_measures_match_plain_counting(odd_texts):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for text in [*TEXTS, *(t for _, t in odd_texts)]:
        found = dict(zip(quality.MEASURES, quality.measure(text)))
        assert tuple(found[n] for n in names) == _plain(text), text


def test_policy_and_ledger_agree(spark, odd_docs, no_docs):
    kept = quality.apply_policy(odd_docs)
    assert kept.schema == odd_docs.schema
    entries = quality.ledger(odd_docs)
    passed = entries.where(quality.passes(quality.PROSE))
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in passed.collect())
    assert quality.apply_policy(no_docs).count() == quality.ledger(no_docs).count() == 0


def test_ablation_counts_what_each_rule_removes_alone(spark):
    rows = [(1, 0), (2, 1), (3, 1 | 2), (4, 2), (5, 2), (6, 1 << 40)]
    policy = quality.Policy("test", ("too_few_words", "repeated_windows"))
    found = quality.ablation(spark.createDataFrame(rows, "doc_id long, failures long"), policy).collect()
    assert {(r.rule, r.failed, r.failed_alone) for r in found} == {("too_few_words", 2, 1), ("repeated_windows", 3, 2)}


@pytest.mark.parametrize("text,rule", [("word " * 30, "repeated_windows"), ("Tell # me | more < about > this * now & then % or $ not", "many_symbols")])
def test_poor_texts_fail_their_rule(spark, text, rule):
    entry = quality.ledger(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert entry.failures & quality.BIT[rule]
