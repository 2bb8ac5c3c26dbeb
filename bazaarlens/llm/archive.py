"""Token archives: one zstandard frame per document, with a seek table.

An archive is a folder of ``.zst`` files and a Parquet ``manifest``. Each file
is a valid zstandard stream in the public seekable format:

    frame of document 1 | frame of document 2 | ... | index | seek table

A frame holds the document's ids as little-endian unsigned 32-bit integers and
ends with its own checksum. The index is a skippable frame with the documents'
ids (int64, the smallest value for null). The seek table is a skippable frame
that lists compressed size, plain size and checksum of every frame, so a reader
fetches and decompresses only the documents it wants. Any zstandard tool turns
a file into the plain ids in document order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlens.llm.tokens import ID_BYTES, encode_in_slices

# Values of the public seekable format.
_SKIPPABLE_INDEX = 0x184D2A50
_SKIPPABLE_SEEK_TABLE = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_NO_ID = -(2**63)

_MANIFEST = "part int, file string, documents long, tokens long"
_DOCUMENT = "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long, ids binary"


class FrameWriter:
    """Writes frames to an open binary stream and the index and seek table at the end."""

    def __init__(self, out):
        self._out = out
        self._zstd = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
        self._entries: list[tuple[int, int, int]] = []
        self._ids: list[int] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._zstd.compress(ids)
        self._out.write(frame)
        self._entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self._ids.append(_NO_ID if doc_id is None else doc_id)
        self.tokens += len(ids) // ID_BYTES

    def finish(self) -> None:
        index = np.array(self._ids, "<i8").tobytes()
        self._out.write(struct.pack("<II", _SKIPPABLE_INDEX, len(index)) + index)
        table = np.array(self._entries, _ENTRY).tobytes() + _FOOTER.pack(len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", _SKIPPABLE_SEEK_TABLE, len(table)) + table)


def read_frames(source, wanted: set[int | None] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, ids before it in the file, ids)`` of all or the wanted documents.

    ``source`` is a seekable binary file. Other documents' frames are skipped.
    A damaged frame or a file of another format raises ``ValueError``.
    """
    size = source.seek(0, 2)
    source.seek(size - _FOOTER.size)
    count, _, magic = _FOOTER.unpack(source.read(_FOOTER.size))
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the file")
    table_at = size - _FOOTER.size - count * _ENTRY.itemsize
    source.seek(table_at)
    entries = np.frombuffer(source.read(count * _ENTRY.itemsize), _ENTRY)
    source.seek(table_at - 8 - 8 * count)
    doc_ids = np.frombuffer(source.read(8 * count), "<i8").tolist()
    zstd = zstandard.ZstdDecompressor()
    at = before = 0
    for doc_id, (packed, plain, checksum) in zip(doc_ids, entries.tolist()):
        doc_id = None if doc_id == _NO_ID else doc_id
        if wanted is None or doc_id in wanted:
            source.seek(at)
            ids = zstd.decompress(source.read(packed)) if plain else b""
            if len(ids) != plain or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
                raise ValueError(f"damaged frame of document {doc_id}")
            yield doc_id, before // ID_BYTES, ids
        at, before = at + packed, before + plain


def write_archive(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order.

    Null ids come first, repeated ids follow each other, a null text holds only
    ``end_id``. A file is written under a name of its own by each attempt; only
    files of attempts that succeeded enter the manifest, so a lost executor or a
    speculative copy leaves nothing that a reader would see.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, out = TaskContext.get().partitionId(), None
        name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            if out is None:
                store, folder = fs.FileSystem.from_uri(path)
                store.create_dir(folder, recursive=True)
                out = store.open_output_stream(f"{folder}/{name}", compression=None)
                writer, documents = FrameWriter(out), 0
            keys = [None if pd.isna(k) else int(k) for k in batch["doc_id"]]
            for key, ids in zip(keys, encode_in_slices(tokenizer_file, batch["text"].tolist())):
                writer.add(key, ids + end)
            documents += len(keys)
        if out is not None:
            writer.finish()
            out.close()
            yield pd.DataFrame({"part": [part], "file": [name], "documents": [documents], "tokens": [writer.tokens]})

    # The hash orders repeated ids and spreads them when one id holds many rows.
    order = ["doc_id", "tie"]
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
        .mapInPandas(write, _MANIFEST)
        .write.parquet(f"{path.rstrip('/')}/manifest")
    )


def read_archive(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of an archive: doc_id, start (ids of all documents before), n_tokens, ids_crc32, ids.

    With ``doc_ids`` only those documents' frames are read and decompressed.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, name in zip(batch["part"], batch["file"]):
                store, folder = fs.FileSystem.from_uri(path)
                with store.open_input_file(f"{folder}/{name}") as source:
                    rows = []
                    for doc_id, start, ids in read_frames(source, wanted):
                        rows.append((part, doc_id, start, len(ids) // ID_BYTES, zlib.crc32(ids), ids))
                        if len(rows) == 1000:
                            yield _frame(rows)
                            rows = []
                    yield _frame(rows)

    manifest = spark.read.schema(_MANIFEST).parquet(f"{path.rstrip('/')}/manifest")
    # One row per file; the running sum over them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    files = max(1, manifest.count())
    return (
        manifest.repartition(files)
        .mapInPandas(read, _DOCUMENT)
        .join(F.broadcast(starts), "part")
        .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32", "ids")
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    df = pd.DataFrame(rows, columns=["part", "doc_id", "start_in_part", "n_tokens", "ids_crc32", "ids"])
    return df.astype({"part": "int32", "doc_id": "Int64", "start_in_part": "int64", "n_tokens": "int64", "ids_crc32": "int64"})
