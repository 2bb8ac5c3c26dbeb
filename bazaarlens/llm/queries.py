"""The operators applied to the tables of one data folder.

Each function takes ``(spark, data_dir)`` and works on every row of its table.
The folder of tokenizer files comes from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm import archive, benchmarks, credentials, infill, lengths, lshforest, packing, pages, quality, simhash, toxicity, whitening
from bazaarlens.llm.tokens import ID_BYTES
from bazaarlens.session import fresh_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (score of 0.7 or more).

    A third of the documents, by the crc32 of their id, is held out of training.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train_toxicity(docs.where(~held_out), table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per encoded length, with what every context limit would keep."""
    docs = table(spark, data_dir, "documents").select("text")
    return lengths.length_histogram(lengths.with_token_count(docs, tokenizer_file()))


def archived_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token archive and report what is read back: doc_id, start, n_tokens, ids_crc32."""
    path = fresh_path(spark, "token-archive")
    archive.write_archive(table(spark, data_dir, "documents"), path, tokenizer_file(), END_ID)
    return archive.read_archive(spark, path).drop("ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and list which piece lies where."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for sequence_id, ids, own in zip(batch["sequence_id"], batch["ids"], batch["pieces"]):
                for p in own:
                    at = p["offset"] * ID_BYTES
                    crc = zlib.crc32(ids[at : at + p["length"] * ID_BYTES])
                    rows.append((p["doc_id"], p["start"], p["length"], crc, p["doc_tokens"], sequence_id, p["offset"]))
            columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            yield pd.DataFrame(np.array(rows, object).reshape(-1, 7), columns=columns).astype("Int64")

    packed = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file(), END_ID)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return packed.select("sequence_id", "ids", "pieces").mapInPandas(pieces, schema)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and failed rules of every document, and whether the prose policy keeps it."""
    entries = quality.ledger(table(spark, data_dir, "documents"))
    base_failed = ~quality.passes(quality.BASE)
    return entries.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        quality.passes(quality.PROSE).alias("kept"),
        "failures",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    found = pages.with_main_text(table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key-like string in the documents with its score."""
    return credentials.credential_findings(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edit distance."""
    return benchmarks.benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, lengths and the digests of both directions."""
    made = infill.with_infill(table(spark, data_dir, "documents").select("doc_id", "text"))
    output, form = F.col("infill.output"), F.col("infill.form")
    return made.select(
        "doc_id",
        F.col("infill.units").alias("n"),
        form.alias("form"),
        "infill.prefix_chars",
        "infill.middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(infill.restored(output, form), 256).alias("restored_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document under shingle sets that are at least 85% alike, and the one kept of each class."""
    return lshforest.near_duplicates(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finite embedding, in steps of 1/256, on the four leading components of the distinct ones.

    ``deviation`` is the squared distance from the mean times n squared, exact,
    and null where that exceeds a long.
    """
    usable = table(spark, data_dir, "embeddings").where(whitening.is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("long"))
    rows = usable.select("vec_id", steps.alias("x"))
    model = whitening.fit_whitening(rows, "x")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    sums = F.array(*(F.lit(int(s)).cast("long") for s in model.sums))
    squares = F.zip_with("x", sums, lambda v, s: F.try_multiply(model.n * v - s, model.n * v - s))
    shares = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues))
    placed = rows.where(F.size("x") == len(model.sums)).select(
        "vec_id",
        F.aggregate(squares, F.lit(0).cast("long"), F.try_add).alias("deviation"),
        F.posexplode(whitening.whitened(model, F.col("x"))).alias("at", "whitened"),
    )
    return placed.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
