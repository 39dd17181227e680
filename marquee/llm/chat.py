"""Turn reply trees into marked-up training conversations.

Messages name the message they answer. Every path from a root to a leaf is one
conversation; paths are found by self-joins that double the distance they span,
so a thread of n turns takes about 2 log2(n) joins. Paths can be ranked by the
scores of their messages, and each chosen one becomes a single text with a mask
of the characters a model should learn.

A turn is written as ``<|role|>text``. Strings that chat templates use as control
marks get a backslash after their first character inside texts, which
``read_conversation`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored

#: What follows the first character of a control mark.
_MARKS = r"(?=\||INST\]|/INST\]|s>|/s>|<SYS>>|</SYS>>)"
END = "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARKS}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARKS}", "$1$2")


def linear_threads(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each answers the one before.

    Turns of equal number follow each other by role and text, null turns come first,
    and repeated rows stay separate messages.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("message_id", F.row_number().over(order))
    return rows.select(
        F.col("conv_id").alias("tree_id"), "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def _nodes(messages: DataFrame) -> DataFrame:
    fields = [F.col("parent_id").cast("string").alias("parent"), F.coalesce("role", F.lit("")).alias("role"),
              F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")]
    unnamed = F.concat(F.lit("?"), F.sha2(F.concat_ws("|", "parent_id", "role", "text"), 256))
    rows = messages.select("tree_id", F.coalesce(F.col("message_id").cast("string"), unnamed).alias("id"), F.struct(*fields).alias("m"))
    return rows.groupBy("tree_id", "id").agg(F.min("m").alias("m")).select("tree_id", "id", "m.*")


def _joined(rows: DataFrame, key: str, links: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` to the links that start at their column ``key``."""
    other = links.select(F.col("tree_id").alias("_tree"), F.col("id").alias("_id"), F.col("up").alias("_up"))
    same = F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col(key) == F.col("_id"))
    return rows.join(other, same, how).drop("_tree", "_id")


def reply_paths(nodes: DataFrame) -> DataFrame:
    """Rows (tree_id, leaf, id, distance): every message on the way from each leaf to its root."""
    ids = nodes.select("tree_id", "id", F.col("id").alias("up"))
    step = _joined(nodes.select("tree_id", "id", "parent"), "parent", ids, "inner").select("tree_id", "id", F.col("_up").alias("up"))
    total, jumps = None, []
    while not (step := stored(step, "reply_links")).isEmpty():
        jumps.append(step)
        total = total or nodes.count()
        if 2 ** len(jumps) > 2 * total:
            raise ValueError("messages answer each other in a circle")
        step = _joined(step, "up", step, "inner").select("tree_id", "id", F.col("_up").alias("up"))
    paths = nodes.select("tree_id", F.col("id").alias("leaf"), "id", F.lit(0).alias("distance"))
    if jumps:
        answered = jumps[0].select(F.col("tree_id").alias("_tree"), F.col("up").alias("_id")).distinct()
        paths = paths.join(answered, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("id") == F.col("_id")), "left_anti")
    for power in reversed(range(len(jumps))):
        here = F.struct("id", "distance")
        above = F.struct(F.col("_up").alias("id"), (F.col("distance") + 2**power).alias("distance"))
        both = F.when(F.col("_up").isNull(), F.array(here)).otherwise(F.array(here, above))
        paths = _joined(paths, "id", jumps[power], "left").select("tree_id", "leaf", F.explode(both).alias("p"))
        paths = paths.select("tree_id", "leaf", "p.*")
    return paths


def format_threads(messages: DataFrame, best: int | None = None, learned: str = "assistant") -> DataFrame:
    """One text per root-to-leaf path of ``messages`` (tree_id, message_id, parent_id, role, text, score).

    Returns tree_id, leaf_id, rank, score, conversation and loss_mask, the spans in code
    points (ends exclusive) of the texts by the role ``learned``. ``rank`` orders the paths
    of a tree by mean score, highest first, then by leaf id; ``best`` keeps that many per tree.
    Null roles, texts and scores read as "" and 0. A message whose parent is missing is a
    root. Rows that repeat a tree's message id count once, the least one; messages without
    an id can have no answers. A circle of answers is an error.
    """
    nodes = stored(_nodes(messages), "reply_nodes")
    paths = reply_paths(nodes)
    content = nodes.select(F.col("tree_id").alias("_tree"), F.col("id").alias("_id"), "role", "text", "score")
    turns = paths.join(content, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("id") == F.col("_id")))
    mark = F.concat(F.lit("<|"), F.regexp_replace("role", r"\|(\\*)>", r"|\\$1>"), F.lit("|>"))
    turns = turns.withColumn("_text", escape(F.col("text"))).withColumn("_mark", mark)
    so_far = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("distance"))
    end = F.sum(F.length("_mark") + F.length("_text")).over(so_far)
    turns = turns.withColumn("_end", end.cast("int"))
    span = F.struct((F.col("_end") - F.length("_text")).alias("start"), F.col("_end").alias("end"))
    turn = F.struct("_end", (-F.col("distance")).alias("at"), F.concat("_mark", "_text").alias("shown"),
                    F.when(F.col("role") == learned, span).alias("span"))
    whole = turns.groupBy("tree_id", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.avg("score").alias("score"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")
    ranked = whole.withColumn("rank", F.row_number().over(order))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    return ranked.select(
        "tree_id", F.col("leaf").alias("leaf_id"), "rank", "score",
        F.concat(F.array_join("turns.shown", ""), F.lit(END)).alias("conversation"),
        F.array_compact("turns.span").alias("loss_mask"),
    )


def read_conversation(conversation: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    parts = F.split(conversation, r"<\|", -1)
    role = lambda part: F.regexp_extract(part, r"(?s)^(.*?)\|>", 1)
    return F.transform(F.slice(parts, 2, F.size(parts) - 2), lambda part: F.struct(
        F.regexp_replace(role(part), r"\|\\(\\*)>", "|$1>").alias("role"),
        unescape(F.substring(part, F.length(role(part)) + 3, F.length(part))).alias("text"),
    ))


def learned_text(conversation: Column, loss_mask: Column) -> Column:
    """All text under the mask, as it was before formatting."""
    return F.array_join(F.transform(
        loss_mask, lambda s: unescape(F.substring(conversation, s["start"] + 1, s["end"] - s["start"]))), "")
