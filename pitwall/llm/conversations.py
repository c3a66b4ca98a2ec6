"""Format reply trees as chat transcripts for training.

Messages point to the message they answer. The best path from the root of a tree to one of its
leaves becomes one conversation. Paths are found by self-joins that double the distance they
look back each time, so a chain of n replies takes about log2(n) joins, and everything runs as
DataFrame operations.

A formatted conversation is a row of turns, each ``<turn role>text</turn>`` and a line break.
Inside roles and texts the characters ``\\``, ``<`` and ``>`` are written as ``\\b``, ``\\l`` and
``\\g``, so no text can open or close a turn, and reading a transcript gives the texts back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.session import materialize

#: Written forms of the characters that mark turns, in the order in which they are replaced.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
OPEN, MIDDLE, CLOSE = "<turn ", ">", "</turn>\n"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _ancestors(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Steps of 1, 2, 4, ... replies back, and each message's depth and summed score.

    Every step holds ``tree_id``, ``id`` and ``back``, the message that many replies earlier.
    The second result leaves out messages that no root leads to, because their replies form a
    circle.
    """
    ids = messages.select("tree_id", F.col("id").alias("parent"), F.lit(True).alias("there"))
    now = materialize(
        messages.join(ids, ["tree_id", "parent"], "left").select("tree_id", "id", F.when(F.col("there"), F.col("parent")).alias("back"), F.lit(1).cast("long").alias("depth"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    )
    steps, open_ = [], now.where("back is not null").count()
    while open_:
        steps.append(now.where("back is not null").select("tree_id", "id", "back"))
        earlier = now.select("tree_id", F.col("id").alias("back"), F.col("back").alias("further"), F.col("depth").alias("more"), F.col("total").alias("above"))
        further = now.where("back is not null").join(earlier, ["tree_id", "back"]).select(
            "tree_id", "id", F.col("further").alias("back"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("total") + F.col("above")).alias("total")
        )
        now = materialize(now.where("back is null").unionByName(further))
        before, open_ = open_, now.where("back is not null").count()
        if open_ == before:
            break
    return steps, now.where("back is null").drop("back")


def best_paths(messages: DataFrame) -> DataFrame:
    """The best path of every tree: ``tree_id``, ``id`` and ``depth`` (1 for the root).

    ``messages`` has ``tree_id``, ``id`` (unique in its tree), ``parent`` and ``score``. The best
    leaf is the one whose path has the highest mean score, then the longest path, then the
    smallest ``id``. Messages without a ``tree_id`` are one tree. A message whose parent is null or missing is a root, and a tree with several
    roots still yields one path. Null scores count 0.
    """
    messages = messages.withColumn("tree_id", F.struct("tree_id"))  # so that null meets null in joins
    steps, reached = _ancestors(messages.select("tree_id", "id", "parent", "score"))
    answered = messages.select("tree_id", F.col("parent").alias("id")).where("id is not null").distinct()
    leaves = reached.join(answered, ["tree_id", "id"], "left_anti")
    rank = F.struct(F.col("total") / F.col("depth"), "depth", (-F.col("id")).alias("first"))
    path = leaves.groupBy("tree_id").agg(F.max(rank).alias("best")).select("tree_id", (-F.col("best.first")).alias("id"))
    for step in steps:
        path = materialize(path.unionByName(path.join(step, ["tree_id", "id"]).select("tree_id", F.col("back").alias("id"))))
    return path.join(reached, ["tree_id", "id"]).select("tree_id.tree_id", "id", "depth")


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One transcript for each reply tree, with the stretches that a model is trained on.

    ``messages`` has the columns of ``best_paths`` and ``role`` and ``text``. Returns ``tree_id``,
    ``formatted`` and ``loss_spans``, the places (``start`` from 0, ``length``, in characters) of
    the texts whose role is ``trained_role``. Messages without a ``tree_id`` are one tree. Null roles and texts count as empty ones. Other
    columns are not read.
    """
    said = messages.select(F.struct("tree_id").alias("tree"), "id", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = best_paths(messages).withColumn("tree", F.struct("tree_id")).join(said, ["tree", "id"])
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(MIDDLE))
    written = turns.select("tree_id", "depth", (F.col("role") == trained_role).alias("trained"), F.length(head).alias("head"), F.length("text").alias("body"), F.concat(head, "text", F.lit(CLOSE)).alias("turn"))
    until = F.sum(F.length("turn").cast("long")).over(Window.partitionBy("tree_id").orderBy("depth"))
    placed = written.withColumn("start", until - F.length("turn") + F.col("head"))
    span = F.when(F.col("trained"), F.struct("start", F.col("body").cast("long").alias("length")))
    return placed.groupBy("tree_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("depth", "turn"))), lambda x: x["turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript as an array of ``role`` and ``text``."""
    turns = F.split(formatted, CLOSE)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(F.substr(turn, F.lit(len(OPEN) + 1)), MIDDLE, 1)).alias("role"),
            unescape(F.substr(turn, F.instr(turn, MIDDLE) + 1)).alias("text"),
        ),
    )


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape(F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees.

    Every row answers the one before it. Rows that share a turn follow each other by role and
    text, so repeated rows are kept as turns of their own; null turns come first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select(F.col("conv_id").alias("tree_id"), place.alias("id"), "role", "text")
    return rows.withColumns({"parent": F.when(F.col("id") > 1, F.col("id") - 1), "score": F.lit(0.0)})
