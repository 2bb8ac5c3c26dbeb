"""Bounded-space online packing of documents into fixed-length token sequences.

Each partition keeps a fixed number of open windows. A document's full windows
leave at once; its rest goes into the open window it fits best. When it fits
none, the fullest window is closed and a new one opened. What is still open at
the end of a partition is packed again in a few merging tasks, which at the end
cut documents so that only their last sequence holds padding.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.storage import saved
from bazaarlens.llm.tokens import ID_BYTES, encode_in_slices

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 64
# Partitions whose leftovers one merging task packs: at most this many times OPEN_WINDOWS windows.
PARTITIONS_PER_MERGE = 32

_PIECE = "struct<doc_id: bigint, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint>"
_PACKED = f"part int, sequence_id bigint, closed boolean, n_tokens bigint, ids binary, pieces array<{_PIECE}>"
# Merged sequences are numbered above all others.
_MERGED = 1 << 62

# doc_id, ids of the document before the piece, ids of the piece, ids of the document
Piece = tuple[int | None, int, bytes, int]


class Packer:
    """The open windows of one task; ``add`` and ``cut_open`` return closed windows."""

    def __init__(self, length: int, windows: int):
        self._size, self._windows = length * ID_BYTES, windows
        self._free: list[tuple[int, int]] = []  # (free bytes, window key), ascending
        self._open: dict[int, list[Piece]] = {}
        self._next = 0

    def add(self, piece: Piece) -> list[list[Piece]]:
        doc_id, start, ids, total = piece
        closed = []
        while len(ids) >= self._size:
            closed.append([(doc_id, start, ids[: self._size], total)])
            ids, start = ids[self._size :], start + self._size // ID_BYTES
        if not ids:
            return closed
        at = bisect_left(self._free, (len(ids), -1))
        if at < len(self._free):
            free, key = self._free.pop(at)
        else:
            if len(self._free) == self._windows:
                closed.append(self._open.pop(self._free.pop(0)[1]))
            free, key, self._next = self._size, self._next, self._next + 1
            self._open[key] = []
        self._open[key].append((doc_id, start, ids, total))
        if free == len(ids):
            closed.append(self._open.pop(key))
        else:
            insort(self._free, (free - len(ids), key))
        return closed

    def still_open(self) -> list[list[Piece]]:
        return list(self._open.values())

    def cut_open(self) -> list[list[Piece]]:
        """The open windows' pieces in a row, cut at every full sequence."""
        closed, window, free = [], [], self._size
        for doc_id, start, ids, total in (p for w in self._open.values() for p in w):
            while ids:
                head, ids = ids[:free], ids[free:]
                window.append((doc_id, start, head, total))
                start, free = start + len(head) // ID_BYTES, free - len(head)
                if not free:
                    closed.append(window)
                    window, free = [], self._size
        return [*closed, window] if window else closed


def _rows(windows: list[list[Piece]], closed: bool, part: int, first_id: int) -> pd.DataFrame:
    rows = []
    for k, window in enumerate(windows):
        pieces, offset = [], 0
        for doc_id, start, ids, total in window:
            n = len(ids) // ID_BYTES
            pieces.append({"doc_id": doc_id, "start": start, "length": n, "offset": offset, "doc_tokens": total})
            offset += n
        rows.append((part, first_id + k, closed, offset, b"".join(p[2] for p in window), pieces))
    return pd.DataFrame(rows, columns=["part", "sequence_id", "closed", "n_tokens", "ids", "pieces"])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = SEQUENCE_TOKENS,
    windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text), each followed by ``end_id``.

    Returns one row per sequence: sequence_id, n_tokens (at most ``length``; a
    trainer pads the rest), ids (little-endian unsigned 32-bit) and ``pieces``,
    which say where in the sequence which part of which document lies. A null
    text holds only ``end_id``; null and repeated doc_ids are packed like any
    other; an empty table gives no rows.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, made, packer = TaskContext.get().partitionId(), 0, Packer(length, windows)
        for batch in batches:
            keys = [None if pd.isna(k) else int(k) for k in batch["doc_id"]]
            closed = []
            for key, ids in zip(keys, encode_in_slices(tokenizer_file, batch["text"].tolist())):
                ids += end
                closed += packer.add((key, 0, ids, len(ids) // ID_BYTES))
                if len(closed) >= 500:
                    yield _rows(closed, True, part, (part << 32) + made)
                    made, closed = made + len(closed), []
            yield _rows(closed, True, part, (part << 32) + made)
            made += len(closed)
        yield _rows(packer.still_open(), False, part, (part << 32) + made)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, made, packer = TaskContext.get().partitionId(), _MERGED, Packer(length, windows)
        for batch in batches:
            closed = []
            for ids, pieces in zip(batch["ids"], batch["pieces"]):
                for p in pieces:
                    at = p["offset"] * ID_BYTES
                    own = ids[at : at + p["length"] * ID_BYTES]
                    closed += packer.add((p["doc_id"], p["start"], own, p["doc_tokens"]))
            yield _rows(closed, True, part, (part << 32) + made)
            made += len(closed)
        yield _rows(packer.cut_open(), True, part, (part << 32) + made)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = saved(source.mapInPandas(pack, _PACKED), "packed")
    left = packed.where(~F.col("closed"))
    merges = left.agg(F.count_distinct("part")).first()[0] // PARTITIONS_PER_MERGE + 1
    merged = left.repartition(merges, "part").sortWithinPartitions("sequence_id").mapInPandas(merge, _PACKED)
    return packed.where("closed").unionByName(merged).select("sequence_id", "n_tokens", "ids", "pieces")
