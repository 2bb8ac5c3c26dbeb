"""Quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a policy (a versioned set of rules) is a bit
mask: applying another policy, or asking what each rule alone removes, reads
the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
_WHITE_SPACE = " \t\n\v\f\r"

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_letter_words",
    "n_doubled_words",
)

# Name and failing condition of each rule over the measures; the position is the bit.
# Only add at the end: stored ledgers refer to rules by bit.
RULES: tuple[tuple[str, str], ...] = (
    ("too_few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    ("upper_case", "2 * n_upper_words > n_words"),
    ("few_letters", "10 * n_letter_words < 7 * n_words"),
    ("doubled_words", "10 * n_doubled_words > 3 * n_words"),
)
BIT = {name: 1 << i for i, (name, _) in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A document passes if it fails none of these rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BIT[r] for r in self.rules)


BASE = Policy("base-1", ("too_few_words", "repeated_windows"))
PROSE = Policy("prose-1", tuple(BIT))


def repeated_window_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``size`` words that occur twice or more, the first included."""
    if len(words) <= size:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-size] + 1).tolist()]
    windows = [joined[a:b] for a, b in zip(starts, ends[size - 1 :].tolist())]
    if len(set(windows)) == len(windows):
        return 0
    first: dict[bytes, int] = {}
    hit = np.zeros(len(words) + 1, np.int64)
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            hit[[i, j]] = 1
    # A word is covered if a repeated window starts at most size - 1 words before it.
    sums = np.cumsum(hit[:-1])
    return int(np.count_nonzero(sums - np.r_[np.zeros(size, np.int64), sums[:-size]]))


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text; null counts as empty."""
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(_WHITE_SPACE)]
    shown = text.split()
    return (
        len(words),
        len(text) - sum(map(text.count, _WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        sum(map(str.isupper, (w for w in shown if len(w) > 1))),
        sum(1 for w in shown if w[0].isalpha() or w[-1].isalpha() or any(map(str.isalpha, w))),
        sum(map(eq, words, words[1:])),
    )


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame(np.array([measure(t) for t in texts], np.int64).reshape(-1, len(MEASURES)), columns=list(MEASURES))


def failure_bits() -> Column:
    """The failed rules of a row with the measures as columns."""
    bits = [F.when(F.expr(condition), F.lit(BIT[name])).otherwise(0) for name, condition in RULES]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total.cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measures and ``failures``.

    Null texts count as empty and so have too few words. Repeated documents give
    repeated rows; an empty table gives none.
    """
    found = docs.select("doc_id", _measured.asNondeterministic()(F.col("text")).alias("m")).select("doc_id", "m.*")
    return found.withColumn("failures", failure_bits())


def passes(policy: Policy, failures: str = "failures") -> Column:
    return F.col(failures).bitwiseAND(F.lit(policy.mask)) == 0


def apply_policy(docs: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they were; repeated rows stay."""
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    measured = rows.withColumn("m", _measured.asNondeterministic()(F.col("document.text"))).select("document", "m.*")
    return measured.where(failure_bits().bitwiseAND(F.lit(policy.mask)) == 0).select("document.*")


def ablation(entries: DataFrame, policy: Policy = PROSE) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those kept if only this rule were dropped.

    One aggregate over the ledger's bits, whatever the number of rules.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(failed.bitwiseAND(F.lit(BIT[name])) != 0).alias("failed"),
            F.count_if(failed == BIT[name]).alias("failed_alone"),
        )
        for name in policy.rules
    ]
    return entries.agg(F.array(*counts).alias("r")).select(F.lit(policy.version).alias("policy"), F.inline("r"))
