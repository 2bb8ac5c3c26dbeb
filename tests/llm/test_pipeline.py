"""The stages of the corpus pipeline over small invented documents."""

from __future__ import annotations

import glob
import os
import random

import pytest

import corpus_pipeline
from bazaarlens.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string"
ITEM = "Which of the seven old harbour towers was built first, and who paid for its copper roof?"
KEY = "9f8a7b6c5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"  # invented for the test


def _prose(seed: int) -> str:
    r = random.Random(seed)
    syllables = "ba lo mi ra tu ne so ki da fe".split()
    return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(120)) + "."


def _folder(spark, tmp_path, rows) -> str:
    docs = [(i, t, None, "web", None if t is None else len(t), None) for i, t in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    items = [(1, ITEM), (2, None), (None, "x")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect(spark, tmp_path, tokenizer_file):
    rows = [
        *((i, _prose(i)) for i in range(1, 9)),
        (20, _prose(1)),  # copy of 1
        (20, _prose(1)),
        (30, f"{_prose(30)} {ITEM} {_prose(31)}"),
        (40, f'{_prose(40)} api_key = "{KEY}" {_prose(41)}'),
        (50, "too short"),
        (51, None),
        (52, ""),
        (None, None),
        (None, _prose(60)),
    ]
    folder = _folder(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(1, 9), 40, None}
    assert KEY not in kept[40].text and kept[40].n_chars == len(kept[40].text)
    assert all(kept[i].text == _prose(i) for i in range(1, 9))

    packed = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for r in packed for p in r.pieces} == set(kept)
    left = {os.path.basename(p).rsplit("-", 1)[0] for p in glob.glob(f"{checkpoint_root(spark)}/bazaarlens/*")}
    assert {name for name, _ in corpus_pipeline.STAGES} <= left


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None)]])
def test_nothing_to_keep(spark, tmp_path, tokenizer_file, rows):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, rows)).count() == 0
