"""Encoding, the length histogram, archives and packing against plain encoding of whole texts."""

from __future__ import annotations

import collections
import io
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from bazaarlens.llm import archive, lengths, packing
from bazaarlens.llm.tokens import TextEncoder
from bazaarlens.session import fresh_path

END = 2


@pytest.fixture(scope="module")
def plain(tokenizer_file, odd_texts) -> list[tuple[int | None, list[int]]]:
    own = Tokenizer.from_file(tokenizer_file)
    return [(i, own.encode(t or "", add_special_tokens=False).ids) for i, t in odd_texts]


def _ids(raw: bytes) -> list[int]:
    return np.frombuffer(raw, "<u4").tolist()


def _by_id(pairs):
    found = collections.defaultdict(list)
    for key, ids in pairs:
        found[key].append(list(ids))
    return {k: sorted(v) for k, v in found.items()}


def test_cached_words_give_the_ids_of_whole_texts(tokenizer_file, odd_texts, plain):
    own = TextEncoder(tokenizer_file)
    assert own.by_word
    for _ in range(2):  # the second time from the cache
        assert [_ids(x) for x in own.encode([t for _, t in odd_texts])] == [ids for _, ids in plain]


def test_any_mix_of_letters_and_marks_gives_the_ids_of_whole_texts(tokenizer_file):
    own, whole = TextEncoder(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    r = random.Random(4)
    letters = "abcdeXYZ" + "éÉßüÜñİıǅŉſœŒ" + "Σςжक़한각e\u0301\u0308" + "019" + ".,!*&'-_<|>…»" + "\x1f\x00\u200b\u00a0"
    words = ["it's", "IT'S.", "we'll...", "<|endoftext|>", "end.<|endoftext|>", "a.....", "'s", "...", "İstanbul,"]
    for _ in range(40):
        words += ["".join(r.choices(letters, k=r.randint(1, 9))) for _ in range(200)]
        words += ["".join(r.choices(letters[:21], k=r.randint(1, 9))) + r.choice(["", ".", "!!", "'", ",***"]) for _ in range(200)]
        text = "".join(w + r.choice([" ", "  ", "\n", "\t"]) for w in r.sample(words, 300))
        assert _ids(own.encode([text])[0]) == whole.encode(text, add_special_tokens=False).ids


def test_tokenizer_that_keeps_spaces_encodes_whole_texts(tokenizer_file):
    own = TextEncoder(tokenizer_file.replace("word_bpe_49k", "byte_bpe_50k"))
    assert not own.by_word
    assert len(own.encode(["a  b"])[0]) > 0


def test_histogram_answers_every_limit(spark, odd_docs, no_docs, tokenizer_file, plain):
    sizes = [len(ids) for _, ids in plain]
    rows = lengths.length_histogram(lengths.with_token_count(odd_docs, tokenizer_file)).collect()
    assert {r.n_tokens: r.documents for r in rows} == dict(collections.Counter(sizes))
    for r in rows:
        longer = [n for n in sizes if n >= r.n_tokens]
        assert (r.documents_from, r.tokens_from) == (len(longer), sum(longer))
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in sizes)
        assert r.share_below == pytest.approx(1 - len(longer) / len(sizes))
    assert lengths.length_histogram(lengths.with_token_count(no_docs, tokenizer_file)).count() == 0


def test_archive_round_trip(spark, odd_docs, tokenizer_file, plain):
    path = fresh_path(spark, "archive-test")
    archive.write_archive(odd_docs, path, tokenizer_file, END)
    rows = archive.read_archive(spark, path).orderBy("start").collect()
    assert _by_id((r.doc_id, _ids(r.ids)) for r in rows) == _by_id((i, [*ids, END]) for i, ids in plain)
    keys = [float("-inf") if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)]).tolist()[:-1]
    some = archive.read_archive(spark, path, [6, 7]).collect()
    assert sorted(r.start for r in some) == sorted(r.start for r in rows if r.doc_id in (6, 7))


def test_empty_archive(spark, no_docs, tokenizer_file):
    path = fresh_path(spark, "archive-test")
    archive.write_archive(no_docs, path, tokenizer_file, END)
    assert archive.read_archive(spark, path).count() == 0


def test_frames_skip_others_and_report_damage():
    out = io.BytesIO()
    writer = archive.FrameWriter(out)
    docs = {5: b"\1\0\0\0" * 9, None: b"", 8: b"\2\0\0\0" * 4}
    for key, ids in docs.items():
        writer.add(key, ids)
    writer.finish()
    assert {k: ids for k, _, ids in archive.read_frames(out)} == docs
    broken = bytearray(out.getvalue())
    broken[12] ^= 255  # inside the first frame
    assert [ids for _, _, ids in archive.read_frames(io.BytesIO(bytes(broken)), {8})] == [docs[8]]
    with pytest.raises(Exception):
        list(archive.read_frames(io.BytesIO(bytes(broken))))


@pytest.mark.parametrize("length,windows", [(64, 4), (4096, 64)])
def test_packing_places_every_token_once(spark, odd_docs, tokenizer_file, plain, length, windows):
    rows = packing.pack_documents(odd_docs.repartition(3), tokenizer_file, END, length, windows).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    pieces = []
    for r in rows:
        assert len(r.ids) == 4 * r.n_tokens <= 4 * length
        at = 0
        for p in r.pieces:
            assert p.offset == at
            at += p.length
            pieces.append((p.doc_id, p.doc_tokens, p.start, _ids(r.ids)[p.offset : at]))
        assert at == r.n_tokens
    total = sum(len(ids) + 1 for _, ids in plain)
    assert sum(len(p[3]) for p in pieces) == total
    once = collections.Counter(i for i, _ in plain)
    for key, ids in plain:
        if once[key] == 1:
            own = sorted((p for p in pieces if p[0] == key), key=lambda p: p[2])
            assert sum((p[3] for p in own), []) == [*ids, END]
            assert [p[2] for p in own] == np.cumsum([0, *(len(p[3]) for p in own)]).tolist()[:-1]
            assert {p[1] for p in own} == {len(ids) + 1}
    assert length * len(rows) <= 1.15 * total + length


def test_packing_nothing(no_docs, tokenizer_file):
    assert packing.pack_documents(no_docs, tokenizer_file, END).count() == 0
