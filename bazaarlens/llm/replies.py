"""Reply trees as training conversations, in DataFrame functions only.

Messages point to the message they answer. Repeated self-joins double the reach
of each pointer, so a tree of depth d takes about log2(d) joins. The paths from
each last reply to its root are then put together, ranked by score, and the
chosen ones are formatted with a reversible template:

    <turn user>text</turn>
    <turn assistant>text</turn>

Inside texts and roles ``&``, ``<`` and ``>`` are written as ``&amp;``, ``&lt;``
and ``&gt;``, so no text can look like a turn mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.storage import saved

LEARNED_ROLE = "assistant"
_TURN_END = "</turn>\n"


def escaped(text: Column) -> Column:
    """Null becomes the empty string."""
    whole = F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;"))
    return F.replace(F.replace(whole, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def unescaped(text: Column) -> Column:
    plain = F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))
    return F.replace(plain, F.lit("&amp;"), F.lit("&"))


def branch_messages(messages: DataFrame) -> DataFrame:
    """``(leaf, id, up)`` for every message on the path from each leaf; ``up`` counts from the leaf.

    ``messages`` has id and parent_id of one type. A message whose parent is
    null or missing is a root. Messages in a reply cycle have no root and no path.
    """
    parents = messages.select(F.col("id").alias("node"), F.col("parent_id").alias("above"))
    there = messages.select(F.col("id").alias("above"))
    hops = [saved(parents.join(there, "above", "left_semi").select("node", "above"), "hops")]
    rows = messages.count()
    # hops[k] leads 2**k messages up.
    while 2 ** len(hops) <= rows:
        last = hops[-1]
        onward = last.select(F.col("node").alias("above"), F.col("above").alias("higher"))
        further = saved(last.join(onward, "above").select("node", F.col("higher").alias("above")), "hops")
        if further.isEmpty():
            break
        hops.append(further)
    else:
        # Only a cycle leads further up than there are messages.
        last = hops[-1]
        endless = last.join(last.select(F.col("node").alias("above")), "above").select("node")
        messages = messages.join(endless.withColumnRenamed("node", "id"), "id", "left_anti")
    answered = messages.select(F.col("parent_id").alias("id")).where(F.col("id").isNotNull())
    path = messages.join(answered, "id", "left_anti").select(F.col("id").alias("leaf"), "id", F.lit(0).alias("up"))
    for k in reversed(range(len(hops))):
        step = hops[k].select(F.col("node").alias("id"), "above")
        further = path.join(step, "id").select("leaf", F.col("above").alias("id"), (F.col("up") + 2**k).alias("up"))
        # Written each time, or every step would repeat all before it twice.
        path = saved(path.unionByName(further), "paths")
    return path


def reply_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every reply tree, one formatted conversation a row.

    ``messages``: id, parent_id, role, text, score. Repeated rows count once; if
    rows of one id differ, the smallest by parent_id, role, text and score counts. A branch scores the
    sum of its messages (null counts 0); ties go to the smaller leaf id. Returns
    root, leaf, rank, formatted and loss_spans: start (from 0) and length in
    characters of each assistant text inside ``formatted``. Null roles and texts
    count as empty; an empty table gives no rows.
    """
    row = F.min(F.struct("parent_id", "role", "text", "score")).alias("row")
    messages = saved(messages.where(F.col("id").isNotNull()).groupBy("id").agg(row).select("id", "row.*"), "messages")
    content = messages.select("id", "role", "text", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    path = branch_messages(messages.select("id", "parent_id"))
    branch = (
        path.join(content.select("id", "score"), "id")
        .groupBy("leaf")
        .agg(F.sum("score").alias("score"), F.max_by("id", "up").alias("root"))
    )
    # Spark keeps only the first rows of each partition before it shuffles for such a rank.
    order = Window.partitionBy("root").orderBy(F.desc("score"), "leaf")
    chosen = branch.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
    return (
        path.join(chosen, "leaf")
        .join(content.drop("score"), "id")
        .select("root", "leaf", "rank", _turn().alias("turn"))
        .groupBy("root", "leaf", "rank")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select("root", "leaf", "rank", *_formatted("turns"))
    )


def _turn() -> Column:
    """One message ready for formatting; sorts by its place on the path."""
    return F.struct(
        (-F.col("up")).alias("place"),
        F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">")).alias("mark"),
        escaped(F.col("text")).alias("text"),
        (F.col("role") == LEARNED_ROLE).alias("learned"),
    )


def _formatted(turns: str) -> tuple[Column, Column]:
    """The formatted text, and the spans of the learned texts by a running offset."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["mark"])
        size = F.length(turn["text"])
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct(
            (begin + size + len(_TURN_END)).alias("at"),
            F.when(turn["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    text = F.array_join(F.transform(turns, lambda t: F.concat(t["mark"], t["text"], F.lit(_TURN_END))), "")
    return text.alias("formatted"), F.aggregate(turns, start, add, lambda s: s["spans"]).alias("loss_spans")


def turns_of(formatted: Column) -> Column:
    """Read a formatted conversation back: array of (role, text)."""
    parts = F.split(formatted, _TURN_END)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda t: F.struct(
            unescaped(F.substring_index(F.substr(t, F.lit(len("<turn ") + 1)), ">", 1)).alias("role"),
            unescaped(F.substr(t, F.instr(t, ">") + 1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def linear_messages(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees: each turn answers the one before.

    Turns are ordered by turn, then role and text where a turn is repeated; null
    turns come first. Rows without conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))
    key = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    at = lambda place: F.concat(key, F.lit("/"), place.cast("string"))
    return placed.select(
        "conv_id",
        at(F.col("place")).alias("id"),
        F.when(F.col("place") > 1, at(F.col("place") - 1)).alias("parent_id"),
        "role",
        "text",
        F.lit(1.0).alias("score"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what a reader gets back from the formatted text.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of each
    turn), loss_chars and loss_sha256 (the text under the loss mask) and
    formatted_chars.
    """
    made = reply_conversations(linear_messages(turns))
    back, learned = turns_of(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss_spans"))
    plain = F.array_join(F.transform(back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    key = F.substring_index("root", "/", 1)
    return made.select(
        F.when(key != "", key).cast("long").alias("conv_id"),
        F.size(back).cast("long").alias("n_turns"),
        F.sha2(plain, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
