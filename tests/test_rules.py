"""Rule mining against a brute-force Apriori count, and the CSV round trip."""

from __future__ import annotations

import json
import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import rules as ops
from bazaarlens.plans import rules as plans
from tests.conftest import newest_table


def brute_force_itemsets(transactions: list[list[str]], min_support: float) -> dict[tuple, int]:
    """Level-wise enumeration with exact subset counting."""
    n = len(transactions)
    need = math.ceil(min_support * n)
    sets = [frozenset(t) for t in transactions]
    out: dict[tuple, int] = {}
    level = {frozenset([i]) for t in sets for i in t}
    size = 1
    while level:
        counts = {c: sum(1 for t in sets if c <= t) for c in level}
        frequent = {c for c, k in counts.items() if k >= need}
        out.update({tuple(sorted(c)): counts[c] for c in frequent})
        size += 1
        items = sorted({i for c in frequent for i in c})
        level = {
            frozenset(c)
            for base in frequent
            for i in items
            if i not in base
            for c in [base | {i}]
            if all(frozenset(s) in frequent for s in combinations(c, size - 1))
        }
    return out


def test_itemsets_and_rules_match_brute_force(spark, sf0001):
    tx = plans.transactions_table(spark, sf0001)
    transactions = [r.items for r in tx.collect()]
    expected = brute_force_itemsets(transactions, 0.05)
    mined = plans.mined(spark, sf0001)
    got = {tuple(r.items): r.freq for r in mined.itemsets.collect()}
    assert got == expected
    n = len(transactions)
    rules = mined.rules.collect()
    for r in rules:
        full = tuple(sorted(r.antecedent + r.consequent))
        assert r.support == pytest.approx(expected[full] / n)
        assert r.confidence == pytest.approx(expected[full] / expected[tuple(r.antecedent)])
        assert r.confidence >= 0.5
    n_expected = sum(
        1
        for items, f in expected.items()
        if len(items) > 1
        for c in items
        if f / expected[tuple(x for x in items if x != c)] >= 0.5
    )
    assert len(rules) == n_expected


def test_hand_worked_rules(spark):
    tx = spark.createDataFrame([(["a", "b"],), (["a", "b"],), (["a", "c"],), (["d"],)], "items array<string>")
    mined = ops.mine(tx, 0.5, 0.5)
    sets = {tuple(r.items): r.freq for r in mined.itemsets.collect()}
    assert sets == {("a",): 3, ("b",): 2, ("a", "b"): 2}
    rules = {(tuple(r.antecedent), tuple(r.consequent)): r for r in mined.rules.collect()}
    assert rules[(("a",), ("b",))].confidence == pytest.approx(2 / 3)
    assert rules[(("b",), ("a",))].confidence == pytest.approx(1.0)
    assert rules[(("a",), ("b",))].lift == pytest.approx(4 / 3)
    assert rules[(("b",), ("a",))].support == pytest.approx(0.5)


def test_rule_reports(spark, sf0001):
    rules = plans.association_rules(spark, sf0001)
    n = rules.count()
    summary = ops.rule_summary(rules).collect()[0]
    assert summary.rules == n
    grid = ops.rule_metric_grid(rules).collect()
    assert sum(r.rules for r in grid) == n
    top = ops.top_rules(rules).collect()
    assert len(top) == 3 * min(20, n)
    exported = plans.rules_csv_export(spark, sf0001).collect()
    assert len(exported) == n
    for r in exported[:50]:
        assert json.loads(r.antecedent) == sorted(json.loads(r.antecedent))
        assert " " not in r.consequent.replace("Very ", "").replace("Very", "")


def test_top_rules_match_python_ranking(spark, sf0001):
    rules = plans.association_rules(spark, sf0001)
    all_rules = [r.asDict() for r in rules.collect()]
    top = ops.top_rules(rules).collect()
    for m in ("support", "confidence", "lift"):
        expected = sorted(
            all_rules,
            key=lambda r: (-r[m], -r["support"], -r["confidence"], -r["lift"], ",".join(r["antecedent"] + r["consequent"])),
        )[:20]
        got = sorted((r for r in top if r.measure == m), key=lambda r: r.position)
        assert [r.position for r in got] == list(range(1, len(expected) + 1))
        assert [(tuple(r.antecedent), tuple(r.consequent)) for r in got] == [
            (tuple(e["antecedent"]), tuple(e["consequent"])) for e in expected
        ]


def test_mining_job_writes_its_summary(spark, sf0001):
    rules = plans.association_rule_mining(spark, sf0001).collect()
    summary = newest_table(spark, "rule_mining_summary").first()
    assert summary.rules == len(rules) > 0
    assert summary.min_lift == min(r.lift for r in rules) and summary.max_lift == max(r.lift for r in rules)


def test_mining_holds_a_bounded_number_of_transactions_per_task(spark, monkeypatch):
    tx = spark.createDataFrame([(["a", "b"],), (["a", "b"],), (["a", "c"],), (["d"],)] * 25, "items array<string>").coalesce(1)
    seen = []

    class Watched(ops.FPGrowth):
        def fit(self, rows):
            seen.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
            return super().fit(rows)

    monkeypatch.setattr(ops, "FPGrowth", Watched)
    monkeypatch.setattr(ops, "ROWS_PER_TASK", 20)
    rules = {(*r.antecedent, *r.consequent): r.confidence for r in ops.mine(tx).rules.collect()}
    assert sum(seen) == 100 and max(seen) <= 20
    assert rules[("b", "a")] == 1 and abs(rules[("a", "b")] - 2 / 3) < 1e-12
