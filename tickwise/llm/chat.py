"""Conversations formatted for training from trees of replies.

Replies form trees; every path from a root to a reply without answers is a
branch. Branches are found by self-joins that double their reach each turn,
ranked by score, and each chosen one is written as one text. Only ids and
scores take part in the search; message texts join the chosen branches.

A turn reads ``<|turn|>role<|says|>text<|end|>``. Control strings inside roles
and texts get a backslash after their first character (one more if they have
some already), so a formatted text can be taken apart again exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.text import cut_lineage

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Control strings of this and other common chat templates, with any backslashes put in before.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>)"


def escape(text: Column | str) -> Column:
    """``text`` without live control strings; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), F.lit(CONTROL), F.lit(r"$1\\$2$3"))


def unescape(text: Column | str) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, F.lit(ESCAPED), F.lit("$1$2$3"))


def branches(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: ``tree``, ``leaf``, ``node`` and ``above`` (steps from the leaf up to the node).

    ``messages`` has ``tree``, ``node`` and ``parent``; nodes are unique in
    their tree. A reply whose parent is missing starts a path of its own.
    Replies whose parents form a circle have no root and are on no path.
    """
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    # jump: for each node, the node 2**k steps above it.
    jump = cut_lineage(nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up")))
    answered = jump.select("tree", F.col("up").alias("node")).distinct()
    paths = nodes.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above"))
    reach, left = 1, jump.count()
    while left:
        higher = paths.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("above") + reach).alias("above"))
        paths = cut_lineage(paths.unionAll(higher))
        further = jump.select("tree", "node", F.col("up").alias("middle")).join(
            jump.select("tree", F.col("node").alias("middle"), "up"), ["tree", "middle"]
        )
        jump = cut_lineage(further.select("tree", "node", "up"))
        before, left, reach = left, jump.count(), 2 * reach
        if left == before:
            # Only nodes below a circle still have someone above them: their paths have no root.
            endless = jump.select("tree", F.col("node").alias("leaf")).distinct()
            return paths.join(endless, ["tree", "leaf"], "left_anti")
    return paths


def format_branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of each tree as texts: ``tree``, ``leaf``, ``rank``, ``n_turns`` and ``formatted``.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and
    ``score``. A branch scores the mean of its replies (null counts as 0); ties go to the
    longer branch, then to the smaller leaf. Null roles and texts are written as empty.
    """
    paths = branches(messages)
    scores = messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc("mean"), F.desc("n_turns"), "leaf")
    chosen = (
        paths.join(scores, ["tree", "node"]).groupBy("tree", "leaf")
        .agg(F.avg("score").alias("mean"), F.count("*").alias("n_turns"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    )
    turn = F.concat(F.lit(TURN), escape("role"), F.lit(SAYS), escape("text"), F.lit(END))
    texts = messages.select("tree", "node", turn.alias("turn"))
    return (
        paths.join(chosen, ["tree", "leaf"]).join(texts, ["tree", "node"])
        .groupBy("tree", "leaf", "rank", "n_turns")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn"))).alias("turns"))
        .select("tree", "leaf", "rank", "n_turns", F.array_join("turns.turn", "").alias("formatted"))
    )


def parse_turns(formatted: Column | str) -> Column:
    """Roles and texts read back from a formatted conversation, as array<struct<role, text>>."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    whole = F.transform(turns, lambda t: F.substring(t, F.lit(1), F.char_length(t) - len(END)))
    return F.transform(
        whole,
        lambda t: F.struct(
            unescape(F.substring_index(t, SAYS, 1)).alias("role"), unescape(F.substring_index(t, SAYS, -1)).alias("text")
        ),
    )


def loss_spans(formatted: Column | str, role: str = "assistant") -> Column:
    """The loss mask: start (from 0) and length, in characters, of each escaped text that ``role`` says."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    head = len(TURN)
    # Running start of each turn, kept with its role and text length.
    seen = F.aggregate(
        turns, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int,role:string>>").alias("spans")),
        lambda state, t: F.struct(
            (state["at"] + head + F.char_length(t)).alias("at"),
            F.concat(state["spans"], F.array(F.struct(
                (state["at"] + head + F.char_length(F.substring_index(t, SAYS, 1)) + len(SAYS)).alias("start"),
                (F.char_length(F.substring_index(t, SAYS, -1)) - len(END)).alias("length"),
                F.substring_index(t, SAYS, 1).alias("role"),
            ))).alias("spans"),
        ),
    )
    return F.transform(F.filter(seen["spans"], lambda s: s["role"] == role), lambda s: F.struct(s["start"], s["length"]))


def masked_text(formatted: Column | str, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
