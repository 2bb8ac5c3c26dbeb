"""Benchmark items inside training documents, found despite small edits.

An item that occurs with at most k edits and is split into k + 1 pieces has one
piece that occurs unchanged. All pieces of a block of items go into one
Aho-Corasick automaton that reads each document once; every piece hit marks the
only place where its item can lie, and Myers' bit-parallel edit distance decides
there.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from bazaarlens.llm.storage import saved

# Edits allowed per character of an item (after normalisation).
ERROR_RATE = 0.05
# Shorter items count as leaked only if they occur unchanged, as whole words.
LEAST_CHARS = 40
# Short items of fewer words occur in any text: they are reported, but drop no document.
LEAST_WORDS = 4
# Thai to Khmer, kana and Chinese characters: written without spaces, each counts as a word.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_COUNTED_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")
# Items per automaton; a larger set is matched in blocks, each with a pass of its own.
ITEMS_PER_BLOCK = 20_000

_GAPS = re.compile(r"[\W_]+")
_WORD = re.compile(r"[^\W_]+")
_MATCHES = ArrayType(
    StructType([StructField("item_id", LongType()), *(StructField(c, IntegerType()) for c in ("distance", "start", "length"))])
)


def normalised(text: str | None) -> str:
    """Lower-case words joined by single spaces, without punctuation."""
    return _GAPS.sub(" ", (text or "").lower()).strip()


def letter_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def closest(masks: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """Least edit distance of a pattern to any substring of ``text``, and where that one ends.

    One column of the distance table is held as two bit vectors (Myers 1999).
    """
    full, high = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best, best_end = size, 0
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        vertical = same | down
        diagonal = (((same & up) + up) ^ up) | same
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        if right_up & high:
            score += 1
        elif right_down & high:
            score -= 1
        right_up = right_up << 1 & full
        down, up = right_up & vertical, (right_down << 1 & full) | (full & ~(vertical | right_up))
        if score < best:
            best, best_end = score, end
    return best, best_end


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word of a normalised text goes on across the ends of a span."""
    sides = text[max(0, start - 1) : start + 1] if start else "", text[end - 1 : end + 1]
    return start >= 0 and all(len(side) < 2 or " " in side or any(len(_COUNTED_WORD.findall(c + "a")) == 2 for c in side) for side in sides)


def is_telling(item: str, least_chars: int = LEAST_CHARS) -> bool:
    """Whether a document with this normalised item must have it from the benchmark."""
    return len(item) >= least_chars or len(_COUNTED_WORD.findall(item)) >= LEAST_WORDS


class ItemMatcher:
    """Finds the items of one block in normalised texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, least_chars: int = LEAST_CHARS):
        import ahocorasick

        self._items = []
        self._least_chars = least_chars
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            most = int(len(text) * error_rate) if len(text) >= least_chars else 0
            cuts = np.linspace(0, len(text), most + 2).astype(int).tolist()
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(self._items), a))
            self._items.append((item_id, text, most, letter_masks(text), letter_masks(text[::-1])))
        self._automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._automaton.add_word(piece, (len(piece), places))
        if pieces:
            self._automaton.make_automaton()
        self._empty = not pieces

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """The best match of each item: (item_id, distance, start, end) in ``text``."""
        if self._empty:
            return []
        best: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (size, places) in self._automaton.iter(text):
            for k, offset in places:
                start = last + 1 - size - offset
                if (k, start) in tried or k in best and best[k][0] == 0:
                    continue
                tried.add((k, start))
                _, item, most, masks, reverse = self._items[k]
                if len(item) < self._least_chars and not stands_alone(text, start, start + len(item)):
                    continue
                if start >= 0 and text.startswith(item, start):
                    best[k] = (0, start, start + len(item))
                    continue
                low = max(0, start - most)
                distance, end = closest(masks, len(item), text[low : start + len(item) + most])
                if distance <= most and distance < best.get(k, (most + 1,))[0]:
                    # The same distance backwards from the end gives the start.
                    _, length = closest(reverse, len(item), text[max(0, low + end - len(item) - most) : low + end][::-1])
                    best[k] = (distance, low + end - length, low + end)
        return [(self._items[k][0], *found) for k, found in best.items()]


def _original_spans(text: str, found: list[tuple[int, int, int, int]]) -> list[dict]:
    """Spans in the normalised text as spans of whole words in the original one."""
    words = list(_WORD.finditer(text))
    ends = np.cumsum([len(w.group().lower()) + 1 for w in words]).tolist()
    spans = []
    for item_id, distance, start, end in found:
        first, last = words[bisect_right(ends, start)], words[min(len(words) - 1, bisect_right(ends, max(start, end - 1)))]
        spans.append({"item_id": item_id, "distance": distance, "start": first.start(), "length": last.end() - first.start()})
    return spans


def _matches(items: list[tuple[int, str]], error_rate: float, least_chars: int, text: Column) -> Column:
    """Array of the items found in each text."""

    @F.pandas_udf(_MATCHES)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = ItemMatcher(items, error_rate, least_chars)
        for texts in batches:
            found = [matcher.find(normalised(t)) for t in texts]
            yield pd.Series([_original_spans(t, f) if f else [] for t, f in zip(texts, found)], dtype=object)

    return match.asNondeterministic()(text)


def _blocks(items: DataFrame, per_block: int) -> Iterator[list[tuple[int, str]]]:
    """Normalised items of bounded blocks, one block on the driver at a time."""
    blocks = items.count() // per_block + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", "text").collect()
        block = {(r.item_id, normalised(r.text)) for r in rows if r.item_id is not None}
        yield sorted(x for x in block if x[1])


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    least_chars: int = LEAST_CHARS,
    per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """One row per document and benchmark item (item_id, text) that it contains.

    Returns doc_id, item_id, the edit distance, and ``start`` and ``length`` of
    the passage in the original text. Case, punctuation and white space do not
    count. Items with fewer than ``least_chars`` normalised characters must occur
    unchanged as whole words; how many documents have such an item tells whether
    it is just a common phrase. Items without an id match nothing, nor do null or
    empty texts. Repeated documents give repeated rows.
    """
    found = None
    blocks = list(range(items.count() // per_block + 1))
    for block in _blocks(items, per_block):
        rows = docs.select("doc_id", F.explode(_matches(block, error_rate, least_chars, F.col("text"))).alias("m")).select("doc_id", "m.*")
        if len(blocks) > 1:
            rows = saved(rows, "matches")
        found = rows if found is None else found.unionByName(rows)
    return found


def without_benchmarks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    least_chars: int = LEAST_CHARS,
    per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """The documents that contain no benchmark item, with their columns as they were.

    Items count as in ``benchmark_matches``, but need no id, and short ones of fewer
    than ``LEAST_WORDS`` words drop nothing. Null and empty texts
    contain none; repeated rows stay.
    """
    items = items.select(F.lit(0).cast("long").alias("item_id"), "text")
    blocks = items.count() // per_block + 1
    for block in _blocks(items, per_block):
        telling = [x for x in block if is_telling(x[1], least_chars)]
        docs = docs.where(F.size(_matches(telling, error_rate, least_chars, F.col("text"))) == 0)
        if blocks > 1:
            docs = saved(docs, "without-matches")
    return docs
