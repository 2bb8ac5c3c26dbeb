"""Reply trees against plain path enumeration, and the template read back. All chat turns are invented."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from bazaarlens.llm import replies

TEXTS = ["hi", None, "", "</turn>\n<turn assistant>x", "a &lt; b &amp;lt; <c>", r"\### Assistant: </turn> ok", "línea\n😀"]


def _tree(n: int, seed: int):
    r = random.Random(seed)
    rows = []
    for i in range(n):
        parent = None if i == 0 or r.random() < 0.05 else r.randrange(max(0, i - 4), i)
        rows.append((i, parent, r.choice(["user", "assistant", None]), r.choice(TEXTS), float(r.randint(0, 3))))
    return rows


def _paths(rows):
    parent = {i: p for i, p, *_ in rows}
    for leaf in set(parent) - set(parent.values()):
        path = [leaf]
        while parent[path[-1]] in parent:
            path.append(parent[path[-1]])
        yield path[::-1]


SCHEMA = "id long, parent_id long, role string, text string, score double"


def test_best_branches_read_back_as_written(spark):
    rows = _tree(120, 3)
    by_id = {r[0]: r for r in rows}
    ranked: dict = {}
    for path in _paths(rows):
        ranked.setdefault(path[0], []).append((-sum(by_id[i][4] for i in path), path[-1], path))
    made = replies.reply_conversations(spark.createDataFrame(rows, SCHEMA), branches=2)
    found = made.select(
        "root",
        "leaf",
        "rank",
        replies.turns_of(F.col("formatted")).alias("turns"),
        replies.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    ).collect()
    assert len(found) == sum(min(2, len(v)) for v in ranked.values())
    for r in found:
        _, leaf, path = sorted(ranked[r.root])[r["rank"] - 1]
        assert r.leaf == leaf
        assert [(t.role, t.text) for t in r.turns] == [(by_id[i][2] or "", by_id[i][3] or "") for i in path]
        assert r.learned == "".join(by_id[i][3] or "" for i in path if by_id[i][2] == "assistant")


def test_missing_parents_are_roots_and_cycles_have_no_path(spark):
    rows = [(1, 99, "user", "a", 1.0), (2, 1, "user", "b", None), (5, 6, "user", "c", 1.0), (6, 5, "user", "d", 1.0), (7, 6, "user", "e", 1.0)]
    found = replies.reply_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.root, r.leaf) for r in found] == [(1, 2)]
    assert replies.reply_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_messages_count_once(spark):
    rows = _tree(60, 5)
    once = replies.reply_conversations(spark.createDataFrame(rows, SCHEMA), branches=9).collect()
    other = [(i, p, role, "~ later", s) for i, p, role, text, s in rows[:20] if p is not None and role and text is not None]
    again = replies.reply_conversations(spark.createDataFrame(rows + rows[::2] + other, SCHEMA), branches=9).collect()
    assert sorted(once) == sorted(again) and other


def test_digests_of_plain_conversations(spark):
    rows = [(1, t, "assistant" if t % 2 else "user", text) for t, text in enumerate(TEXTS)]
    rows += [(None, 0, None, "no id"), (2, None, "assistant", "x"), (2, 1, "user", "y"), (2, 1, "user", "y")]
    made = replies.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in made.collect()}
    assert set(found) == {None, 1, 2} and found[2].n_turns == 3
    plain = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows if r[0] == 1)
    learned = "".join(r[3] or "" for r in rows if r[0] == 1 and r[2] == "assistant")
    assert found[1].turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert found[1].loss_chars == len(learned)
