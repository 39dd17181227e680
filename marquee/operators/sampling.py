"""Samples and splits that repeat exactly for a seed, on any partitioning.

Every draw is ``uniform(seed, salt, identity)`` (see ``functions.hashing``).
The identity of a row is either a unique key (``id_cols``), or, for tables
without one, the row's values plus a copy number that tells identical rows
apart, so a draw does not change when the table is rewritten or grows.

Exact-size splits (a test side of exactly round(share * n) rows per stratum)
are computed without ranking a whole stratum in one task: a histogram of the
draws over 2^20 buckets locates the bucket holding the cut-off, and only the
rows of that one bucket are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.hashing import uniform, with_copy_number

_BUCKETS = 1 << 20


def _identity(df: DataFrame, id_cols: list[str] | None) -> tuple[DataFrame, list[str], list[str]]:
    """(frame, identity columns, helper columns to drop afterwards)."""
    if id_cols:
        return df, list(id_cols), []
    numbered = with_copy_number(df, df.columns, "_copy_no")
    return numbered, df.columns + ["_copy_no"], ["_copy_no"]


def bernoulli_sample(
    df: DataFrame, fraction: float, seed: int, id_cols: list[str] | None = None, salt: str = "sample"
) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    base, ident, helpers = _identity(df, id_cols)
    kept = base.where(uniform(seed, salt, *ident) < F.lit(float(fraction)))
    return kept.drop(*helpers)


def weighted_split(
    df: DataFrame,
    weights: dict[str, float],
    seed: int,
    id_cols: list[str] | None = None,
    salt: str = "split",
    split_col: str = "split",
) -> DataFrame:
    """Label every row with one split name; shares follow ``weights``.

    The weights are normalised; the first name takes the lowest draws.
    """
    total = float(sum(weights.values()))
    base, ident, helpers = _identity(df, id_cols)
    u = uniform(seed, salt, *ident)
    names = list(weights)
    expr: Column | None = None
    edge = 0.0
    for name in names[:-1]:
        edge += weights[name] / total
        expr = F.when(u < F.lit(edge), F.lit(name)) if expr is None else expr.when(u < F.lit(edge), F.lit(name))
    last = F.lit(names[-1])
    labelled = base.withColumn(split_col, last if expr is None else expr.otherwise(last))
    return labelled.drop(*helpers)



def _target(n: Column, share: float, rounding: str) -> Column:
    exact = n * F.lit(float(share))
    if rounding == "ceil":
        # Guard against 0.25 * 400 = 100.00000000000001 style artefacts.
        return F.ceil(exact - F.lit(1e-9))
    return F.floor(exact + F.lit(0.5))


def exact_share_split(
    df: DataFrame,
    id_cols: list[str],
    share: float,
    seed: int,
    strata: list[str] | None = None,
    rounding: str = "round",
    salt: str = "holdout",
    split_col: str = "split",
    chosen: str = "test",
    rest: str = "train",
) -> DataFrame:
    """Choose exactly ``share`` of each stratum (rounded or ceiled) uniformly.

    The chosen rows are those with the smallest draws in their stratum (ties by
    identity), so the choice is uniform within a stratum and repeatable.
    """
    cols = df.columns + [split_col]
    strata = list(strata or [])
    no_strata = not strata
    d = df
    if no_strata:
        d = d.withColumn("_all", F.lit(0))
        strata = ["_all"]
    d = d.withColumn("_u", uniform(seed, salt, *id_cols)).withColumn(
        "_b", F.floor(F.col("_u") * _BUCKETS).cast("int")
    )
    hist = d.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_stratum = Window.partitionBy(*strata)
    before = by_stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = (
        hist.withColumn("_n", F.sum("_c").over(by_stratum))
        .withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
        .withColumn("_t", _target(F.col("_n"), share, rounding))
    )
    edges = hist.where((F.col("_before") < F.col("_t")) & (F.col("_t") <= F.col("_before") + F.col("_c"))).select(
        *strata, F.col("_b").alias("_edge"), (F.col("_t") - F.col("_before")).alias("_need")
    )
    # One edge row per stratum (none when its target is 0), joined on the strata.
    # Without strata every row shares one key and there is at most one edge
    # row, so it is broadcast. With strata the edges are stored first: Spark then
    # knows how few they are and sends them to the rows, instead of shuffling and
    # sorting all rows by a handful of strata.
    if not no_strata:
        edges = edges.persist()
        edges.count()
    marked = d.join(F.broadcast(edges) if no_strata else edges, strata, "left")
    clear = marked.where(F.col("_edge").isNull() | (F.col("_b") != F.col("_edge"))).withColumn(
        split_col, F.when(F.col("_b") < F.col("_edge"), F.lit(chosen)).otherwise(F.lit(rest))
    )
    boundary = marked.where(F.col("_b") == F.col("_edge"))
    in_bucket = Window.partitionBy(*strata, "_b").orderBy("_u", *id_cols)
    boundary = boundary.withColumn(
        split_col, F.when(F.row_number().over(in_bucket) <= F.col("_need"), F.lit(chosen)).otherwise(F.lit(rest))
    )
    return clear.select(*cols).unionByName(boundary.select(*cols))


def uniform_rows(
    df: DataFrame, n: int, seed: int, id_cols: list[str] | None = None, salt: str = "pick"
) -> DataFrame:
    """Exactly min(n, rows) rows drawn uniformly without replacement.

    The n smallest draws win; ``orderBy().limit()`` runs as a distributed
    top-k, each task keeping only n candidates.
    """
    base, ident, helpers = _identity(df, id_cols)
    drawn = base.withColumn("_u", uniform(seed, salt, *ident))
    return drawn.orderBy("_u", *ident).limit(int(n)).drop("_u", *helpers)


def pick_one_per_row(
    requests: DataFrame, choices: DataFrame, key: str, seed: int, salt: str = "prompt"
) -> DataFrame:
    """For each request, one row of ``choices`` drawn uniformly and independently.

    ``choices`` must carry a dense ``rank`` 1..m and be small (the caller
    bounds it); it is broadcast, and each request joins the rank it drew.
    """
    m = choices.agg(F.count(F.lit(1)).alias("_m"))
    with_m = requests.crossJoin(F.broadcast(m))
    drawn = with_m.withColumn(
        "_pick", (F.floor(uniform(seed, salt, key) * F.col("_m")) + 1).cast("int")
    )
    picked = drawn.join(F.broadcast(choices), drawn["_pick"] == choices["rank"])
    return picked.drop("_m", "_pick")

