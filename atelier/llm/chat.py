r"""Conversations as one prefix tree of formatted turns, laid out for training.

Every turn becomes ``<turn ROLE>text</turn>`` and a line end.  ``&``, ``<`` and
``>`` inside roles and texts are written as ``&amp;``, ``&lt;`` and ``&gt;``, so no
text can end its turn or start another, and reading back restores it exactly.

Conversations that begin with the same turns share them: a turn with its whole
history is one node, emitted once.  The layout is depth-first, so a node stands
right after its last ancestor or after an earlier branch.  Each node carries

* ``start`` and ``chars``: its place in the emitted stream,
* ``position``: the position id of its first character, which continues its
  ancestors and ignores other branches,
* ``visible_until``: the end of its subtree.  Exactly the characters from
  ``start`` to there may attend to the node, as it is their ancestor,
* ``loss_start`` and ``loss_chars``: the part to learn from, which is the text
  of an assistant's turn and none of the markup.

Lengths count characters.  Null roles and texts count as empty.  Turns are
ordered by number (null first), then role, then text; repeated rows are turns
of their own.  Rows without a ``conv_id`` belong to no
conversation and are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import checkpoint_root

#: Characters of the markup and what stands for them; ``&`` comes first when writing and last when reading.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
CLOSE = "</turn>\n"


def escape(text: Column) -> Column:
    for mark, written in ESCAPES.items():
        text = F.replace(text, F.lit(mark), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for mark, written in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(mark))
    return text


@dataclass
class ChatTree:
    """``nodes`` holds each shared turn once; ``turns`` names the node of every turn (``conv_id, depth, node``)."""

    nodes: DataFrame
    turns: DataFrame


def _formatted(conversations: DataFrame) -> DataFrame:
    """Every turn with its markup, its depth and the key of its node, which hashes the whole history."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    opening = F.concat(F.lit("<turn "), escape(role), F.lit(">"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    learned = role == "assistant"
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id",
        F.row_number().over(order).alias("depth"),
        F.concat(opening, escape(text), F.lit(CLOSE)).alias("formatted"),
        F.when(learned, F.length(opening)).otherwise(0).alias("loss_start"),
        F.when(learned, F.length(escape(text))).otherwise(0).alias("loss_chars"),
    )
    by_depth = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = [F.bit_xor(F.xxhash64(F.lit(salt), "depth", "formatted")).over(by_depth) for salt in (1, 2)]
    return turns.select(
        "*",
        F.length("formatted").cast("bigint").alias("chars"),
        history[0].alias("branch"),
        F.concat_ws("-", *history).alias("node"),
        (F.sum(F.length("formatted")).over(by_depth) - F.length("formatted")).alias("position"),
    )


def _emission(owned: DataFrame, ranks: DataFrame) -> DataFrame:
    """Where each conversation's own nodes begin and end in the stream: running totals within partitions, then over them."""
    share = ranks.select("rank").join(owned, "rank", "left").select(
        "rank", F.shiftright("rank", 33).alias("part"), F.coalesce("new_chars", F.lit(0)).alias("new_chars"), "first_position"
    )
    parts = share.groupBy("part").agg(F.sum("new_chars").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    ends = F.sum("new_chars").over(Window.partitionBy("part").orderBy("rank")) + F.col("before")
    return share.join(before, "part").select("rank", "first_position", ends.alias("ends"), (ends - F.col("new_chars")).alias("begins"))


def chat_tree(conversations: DataFrame) -> ChatTree:
    """Merge conversations (``conv_id, turn, role, text``) that share their first turns and lay the tree out depth-first.

    Conversations sorted by their path of nodes follow each other as in a
    depth-first walk, so each one emits exactly the nodes that none before it has.
    """
    checkpoint_root(conversations.sparkSession)
    turns = _formatted(conversations).checkpoint()
    paths = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "branch"))).alias("path"))
    ranks = (
        paths.repartitionByRange(F.col("path"), F.col("conv_id"))
        .sortWithinPartitions("path", "conv_id")
        .select("conv_id", F.monotonically_increasing_id().alias("rank"))
        .checkpoint()
    )
    joined = turns.select("conv_id", "node", "position", "chars").join(ranks, "conv_id")
    spans = joined.groupBy("node").agg(F.min("rank").alias("owner"), F.max("rank").alias("last"), F.first("position").alias("position"), F.first("chars").alias("chars"))
    owned = spans.groupBy(F.col("owner").alias("rank")).agg(F.sum("chars").alias("new_chars"), F.min("position").alias("first_position"))
    emitted = _emission(owned, ranks).checkpoint()
    texts = turns.groupBy("node").agg(*[F.first(c).alias(c) for c in ("formatted", "loss_start", "loss_chars")])
    nodes = (
        spans.join(emitted.select(F.col("rank").alias("owner"), "begins", "first_position"), "owner")
        .join(emitted.select(F.col("rank").alias("last"), F.col("ends").alias("visible_until")), "last")
        .join(texts, "node")
        .select(
            "node", "formatted", (F.col("begins") + F.col("position") - F.col("first_position")).alias("start"),
            "chars", "position", "visible_until", "loss_start", "loss_chars",
        )
    )
    return ChatTree(nodes, turns.select("conv_id", "depth", "node"))


def read_turns(tree: ChatTree) -> DataFrame:
    """Every conversation's turns read back from the tree: ``role``, ``text``, what is ``learned``, and the length as ``chars``."""
    role = F.regexp_extract("formatted", "^<turn ([^>]*)>", 1)
    opening = F.length(role) + len("<turn >")
    text = F.substring("formatted", opening + 1, F.length("formatted") - opening - len(CLOSE))
    learned = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))
    return tree.turns.join(tree.nodes, "node").select(
        "conv_id", "depth", unescape(role).alias("role"), unescape(text).alias("text"), unescape(learned).alias("learned"), "chars"
    )
