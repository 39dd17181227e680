"""Users and ratings as they arrive: vectors without a refit, ids in turn, and the running popular list."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import fold_in, users
from marquee.session import fresh_dir, read_table


def test_vectors_equal_a_plain_solution(spark):
    rng = np.random.default_rng(5)
    factors = {i: rng.normal(size=4).astype(np.float32) for i in range(30)}
    items = spark.createDataFrame([(i, f.tolist()) for i, f in factors.items()], "id long, features array<float>")
    rated = [(u, int(rng.integers(0, 35)), float(rng.integers(1, 11)) / 2) for u in range(20) for _ in range(u)]
    rated += [(50, 3, 4.0)] * 3 + [(51, 3, 4.0)] * 3 + [(52, 99, 4.0), (None, 1, 1.0), (53, None, 1.0), (54, 1, None)]
    vectors = fold_in.fold_in(items, spark.createDataFrame(rated, "user_id long, movie_id long, rating double"), 0.05).collect()
    found = {r["id"]: r for r in vectors}
    own = {u: [(factors[m].astype(float), r) for v, m, r in rated if v == u and m in factors and r is not None] for u in {x[0] for x in rated} - {None}}
    assert set(found) == {u for u, rows in own.items() if rows}
    for user, r in found.items():
        m, y = np.array([x[0] for x in own[user]]), np.array([x[1] for x in own[user]])
        want = np.linalg.solve(m.T @ m + 0.05 * len(y) * np.eye(4), m.T @ y)
        assert r["n_used"] == len(y) and np.allclose(r["features"], want, atol=1e-9)
    assert found[50]["features"] == found[51]["features"]


def plain_ids(rows, top):
    made = []
    for form, user in rows:
        new = user is None or user > top
        user = top + 1 if user is None else user
        top = max(top, user)
        made.append((form, user, new))
    return made


@pytest.mark.parametrize("seed", range(4))
def test_ids_in_turn(spark, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice([None, None, rng.randrange(1, 40 + i)])) for i in range(300)]
    shuffled = rng.sample(rows, len(rows))
    df = spark.createDataFrame(shuffled, "form_id long, user_id long").repartition(7)
    got = users.ids_in_turn(df, 20, "form_id", ["form_id"]).collect()
    assert sorted(tuple(r) for r in got) == plain_ids(rows, 20)
    assert users.ids_in_turn(df.limit(0), 20, "form_id", ["form_id"]).count() == 0


def _in_files(df, order, n):
    """The rows of ``df`` in ``n`` files, written one after the other in ``order``."""
    folder = fresh_dir(df.sparkSession, "test_stream")
    keyed = df.withColumn("_part", F.ntile(n).over(Window.orderBy(*order))).persist()

    def write(part):
        keyed.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(folder)

    return folder, write
