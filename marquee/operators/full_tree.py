"""A decision tree grown to the end, with exact thresholds.

Every value of every feature is tried as a division of its node. All nodes of a level are divided
together: their rows are counted per value, and running counts along the sorted values tell how each
division would separate the labels. Values are sorted within slots, ranges of about equally many rows,
and counts are carried from slot to slot, so no task sorts a whole feature of a large node. The rows of a
node that has become small are set aside, and all small nodes are then divided to the end side by side,
each in one task, so the number of passes over the table depends on the large nodes only.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from marquee.operators.passes import matrix
from marquee.session import fresh_dir, shared_dir

SLOT_ROWS = 50_000
# A node is divided to the end within one task when it has at most half of all rows and at most LARGEST_SMALL
# (about half a GB of memory at 30 features), or at most SMALL_NODE anyway.
SMALL_NODE, LARGEST_SMALL = 8192, 131_072
NODES = "path string, n_0 long, n_1 long, feature int, threshold double"
NODE_COLUMNS = ["path", "n_0", "n_1", "feature", "threshold"]


def _exact_sum(left: tuple[int, int], n_0: int, n_1: int) -> Fraction:
    """The sum over both sides of the squared label counts over the side's rows."""
    return sum(Fraction(a * a + b * b, a + b) for a, b in (left, (n_0 - left[0], n_1 - left[1])))


def _choose(divisions: list[Row], n_0: int, n_1: int) -> tuple:
    """The division with the largest sum of squared label counts over side sizes, compared as fractions."""
    best = min(divisions, key=lambda d: (-_exact_sum((d["n_0"], d["n_1"]), n_0, n_1), d["at"]["feature"], d["at"]["value"]))
    at = best["at"]
    return at["feature"], at["value"], (at["value"] + at["next"]) / 2, best["n_0"], best["n_1"]


def _divisions(rows: DataFrame) -> DataFrame:
    """The best division of every node of ``rows`` (path, x, slots, n_0, n_1) that has one."""
    cell = ["path", "feature", "slot"]
    each = rows.select("path", "n_0", "n_1", F.posexplode(F.arrays_zip("x", "slots")).alias("feature", "_at"))
    values = each.groupBy("path", "feature", F.col("_at.slots").alias("slot"), F.col("_at.x").alias("value")).agg(
        F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"))
    along = Window.partitionBy("path", "feature").orderBy("slot")
    whole, before = Window.partitionBy("path", "feature"), along.rowsBetween(Window.unboundedPreceding, -1)
    slots = values.groupBy(*cell).agg(F.sum("n_0").alias("_0"), F.sum("n_1").alias("_1"), F.min("value").alias("_least")).select(
        *cell, *[F.coalesce(F.sum(f"_{k}").over(before), F.lit(0)).alias(f"before_{k}") for k in (0, 1)],
        *[F.sum(f"_{k}").over(whole).alias(f"all_{k}") for k in (0, 1)], F.lead("_least").over(along).alias("next_slot"))
    inside = Window.partitionBy(*cell).orderBy("value")
    left = [(F.sum(f"n_{k}").over(inside.rowsBetween(Window.unboundedPreceding, 0)) + F.col(f"before_{k}")).alias(f"left_{k}") for k in (0, 1)]
    tried = values.join(slots, cell).select(
        *cell, "value", "all_0", "all_1", *left, F.coalesce(F.lead("value").over(inside), "next_slot").alias("next"))

    def purity(a, b):
        return (a.cast("double") * a + b.cast("double") * b) / (a + b)

    a, b = F.col("left_0"), F.col("left_1")
    tried = tried.where("next is not null").withColumn("_sum", purity(a, b) + purity(F.col("all_0") - a, F.col("all_1") - b))
    # Rounded sums only leave out what is clearly worse: first within each slot, then within the node.
    for node in (cell, ["path"]):
        tried = tried.withColumn("_most", F.max("_sum").over(Window.partitionBy(*node))).where("_sum >= _most * (1 - 1e-12)")
    equal = tried.groupBy("path", "all_0", "all_1", "left_0", "left_1").agg(F.min(F.struct("feature", "value", "next")).alias("at"))
    division = F.struct(F.col("left_0").alias("n_0"), F.col("left_1").alias("n_1"), "at")
    nodes = equal.groupBy("path", "all_0", "all_1").agg(F.collect_list(division).alias("_divisions"))
    choose = F.udf(_choose, "struct<feature:int,value:double,threshold:double,n_0:long,n_1:long>")
    return nodes.select("path", "all_0", "all_1", choose("_divisions", "all_0", "all_1").alias("best"))


def _divide(x: np.ndarray, n: np.ndarray) -> tuple[int, float, float]:
    """Feature, value and threshold of the best division of one node (distinct rows ``x``, their label counts ``n``)."""
    order = np.argsort(x, axis=0)
    values = np.take_along_axis(x, order, 0)
    left, whole = np.cumsum(n[order], axis=0)[:-1], n.sum(axis=0)
    sums = sum((side.astype(float) ** 2).sum(axis=2) / side.sum(axis=2) for side in (left, whole - left))
    sums[values[1:] == values[:-1]] = -1
    # Rounded sums only leave out what is clearly worse; equal counts are compared once, by their first place.
    first: dict[tuple[int, int], tuple[int, int]] = {}
    for feature, at in np.argwhere(sums.T >= sums.max() * (1 - 1e-12)).tolist():
        first.setdefault(tuple(left[at, feature].tolist()), (feature, at))
    feature, at = min(first.items(), key=lambda d: (-_exact_sum(d[0], *whole.tolist()), d[1]))[1] if len(first) > 1 else next(iter(first.values()))
    value, following = values[at : at + 2, feature].tolist()
    return feature, value, (value + following) / 2


def _grow(rows: pa.Table) -> pa.Table:
    """All nodes below and including the one whose rows are given."""
    x = matrix(rows["x"].combine_chunks())
    n = np.column_stack([rows[name].to_numpy() for name in ("n_0", "n_1")])
    nodes, left_open = [], [(rows["path"][0].as_py(), np.arange(len(x)))]
    while left_open:
        path, at = left_open.pop()
        counts = n[at].sum(axis=0).tolist()
        if len(at) == 1 or not all(counts):
            nodes.append((path, *counts, None, None))
            continue
        feature, value, threshold = _divide(x[at], n[at])
        nodes.append((path, *counts, feature, threshold))
        goes_left = x[at, feature] <= value
        left_open += [(path + "L", at[goes_left]), (path + "R", at[~goes_left])]
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.float64())
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*nodes), kinds)], names=NODE_COLUMNS)


def full_tree(rows: DataFrame) -> DataFrame:
    """All nodes of the tree over ``rows`` (features, equally many finite numbers each; label 0 or 1).

    A node is divided until its rows share one label or all features: rows whose feature is at most some
    value go left. Chosen is the largest sum, over both sides, of the squared label counts divided by the
    side's rows; ties go to the smaller feature, then the smaller value. The threshold is the midpoint to the
    next value in the node. Returns path ('' for the root, then L and R), n_0, n_1, feature and threshold,
    the last two null for leaves. No rows give no nodes.
    """
    spark = rows.sparkSession
    shared_dir(spark)  # makes sure a checkpoint folder is set
    counted = rows.groupBy(F.col("features").cast("array<double>").alias("x")).agg(
        *[F.count_if(F.col("label") == k).alias(f"n_{k}") for k in (0, 1)]).checkpoint()
    n, width = counted.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not n:
        return spark.createDataFrame([], NODES)
    shares = np.linspace(0, 1, n // SLOT_ROWS + 2)[1:-1].tolist()
    features = counted.select(*[F.col("x")[k].alias(f"x{k}") for k in range(width)])
    edges = features.approxQuantile(features.columns, shares, 0.1 / (len(shares) + 1)) if shares else [[]] * width

    @F.arrow_udf("array<int>")
    def slots(x: pa.Array) -> pa.Array:
        values = matrix(x) if len(x) else np.zeros((0, width))
        return pa.array(list(np.stack([np.searchsorted(e, values[:, k]) for k, e in enumerate(edges)], 1).astype(np.int32)), pa.list_(pa.int32()))

    out = fresh_dir(spark, "full_tree")
    n_0, n_1 = counted.agg(F.sum("n_0"), F.sum("n_1")).first()
    nodes = spark.createDataFrame([("", n_0, n_1)], "path string, n_0 long, n_1 long")
    mixed_rows = counted.select(F.lit("").alias("path"), "x", slots("x").alias("slots"), "n_0", "n_1", F.lit(n_0 + n_1).alias("size"))
    if not (n_0 and n_1):
        mixed_rows = mixed_rows.limit(0)
    limit = max(SMALL_NODE, min(LARGEST_SMALL, (n_0 + n_1) // 2))
    small, level = F.col("size") <= limit, 0
    set_aside = (F.col("n_0") > 0) & (F.col("n_1") > 0) & (F.col("n_0") + F.col("n_1") <= limit)
    while True:
        mixed_rows.where(small).select("path", "x", "n_0", "n_1").write.parquet(f"{out}/small/level={level}")
        open_rows = mixed_rows.where(~small)
        best = _divisions(open_rows).select("path", "all_0", "all_1", "best.*").checkpoint()
        nodes.where(~set_aside).join(best.select("path", "feature", "threshold"), "path", "left").select(
            *NODE_COLUMNS).write.parquet(f"{out}/nodes/level={level}")
        if best.isEmpty():
            break
        sides = F.explode(F.array(
            F.struct(F.lit("L").alias("side"), F.col("n_0").alias("a"), F.col("n_1").alias("b")),
            F.struct(F.lit("R").alias("side"), (F.col("all_0") - F.col("n_0")).alias("a"), (F.col("all_1") - F.col("n_1")).alias("b"))))
        nodes = best.select("path", sides.alias("s")).select(F.concat("path", "s.side").alias("path"), F.col("s.a").alias("n_0"), F.col("s.b").alias("n_1"))
        goes_left = F.col("x")[F.col("feature")] <= F.col("value")
        own = [F.when(goes_left, F.col(f"d.n_{k}")).otherwise(F.col(f"all_{k}") - F.col(f"d.n_{k}")) for k in (0, 1)]
        mixed_rows = open_rows.alias("r").join(best.alias("d"), "path").where((own[0] > 0) & (own[1] > 0)).select(
            F.concat("path", F.when(goes_left, "L").otherwise("R")).alias("path"), "x", "slots", "r.n_0", "r.n_1",
            (own[0] + own[1]).alias("size")).checkpoint()
        level += 1
    aside = spark.read.schema("path string, x array<double>, n_0 long, n_1 long").parquet(
        *[f"{out}/small/level={k}" for k in range(level + 1)])
    aside.groupBy("path").applyInArrow(_grow, NODES).write.parquet(f"{out}/nodes/below")
    return spark.read.schema(NODES).parquet(*[f"{out}/nodes/level={k}" for k in range(level + 1)], f"{out}/nodes/below")
