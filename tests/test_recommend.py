"""Recommender: quality on planted low-rank ratings, top-n laws, job invariants."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marquee.operators import recommend
from marquee.plans import recommender_jobs as rj
from marquee.plans import sampling_jobs
from marquee.session import read_table, shared_dir


def _planted(spark, seed=0):
    # Made-up ratings: 200 users x 100 items from rank-3 factors, 40% observed.
    rng = np.random.default_rng(seed)
    u = rng.uniform(0.5, 1.25, (200, 3))
    v = rng.uniform(0.5, 1.25, (100, 3))
    full = u @ v.T
    mask = rng.random(full.shape) < 0.4
    rows = [(int(i), int(j), float(full[i, j])) for i, j in zip(*np.nonzero(mask))]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    return df, float(full[mask].std())


def test_als_beats_the_mean_on_planted_ratings(spark):
    df, sd = _planted(spark)
    df = df.withColumn("split", F.when(F.xxhash64("user_id", "movie_id") % 5 == 0, "test").otherwise("train"))
    model = recommend.fit_als(df.where("split = 'train'"), rank=3, max_iter=15, reg_param=0.01, seed=0)
    preds = recommend.predict(model, df.where("split = 'test'"))
    err = preds.agg(recommend.rmse(preds)).first()[0]
    assert err < sd / 2


def test_top_n_matches_dot_products(spark):
    df, _ = _planted(spark, seed=1)
    model = recommend.fit_als(df, rank=3, max_iter=5, reg_param=0.05, seed=0)
    top = recommend.top_n(model, 5, "user").collect()
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    by_user: dict[int, list] = {}
    for r in top:
        by_user.setdefault(r["user_id"], []).append(r)
    assert len(by_user) == len(users)
    for uid, recs in list(by_user.items())[:20]:
        recs.sort(key=lambda r: r["rank"])
        scores = sorted(((float(users[uid] @ items[i]), i) for i in items), key=lambda t: (-t[0], t[1]))
        assert [r["rank"] for r in recs] == [1, 2, 3, 4, 5]
        assert all(a["score"] >= b["score"] for a, b in zip(recs, recs[1:]))
        for r, (s, _) in zip(recs, scores[:5]):
            assert abs(r["score"] - s) < 1e-4


def test_score_pairs_marks_unknown(spark):
    df, _ = _planted(spark, seed=2)
    model = recommend.fit_als(df, rank=3, max_iter=3, reg_param=0.05, seed=0)
    pairs = spark.createDataFrame([(1, 1), (1, 10_000), (None, 1), (2**40, 1)], "user_id long, movie_id long")
    out = {(r["user_id"], r["movie_id"]): (r["known"], r["prediction"]) for r in recommend.score_pairs(model, pairs).collect()}
    assert out[(1, 1)][0] is True and out[(1, 1)][1] is not None
    assert out[(1, 10_000)] == (False, None)
    assert out[(None, 1)] == (False, None)
    assert out[(2**40, 1)] == (False, None)


def test_evaluation_jobs_laws(spark, sf001):
    row = rj.als_train_evaluate(spark, sf001).first()
    assert row["n_train"] + row["n_test"] == row["n_valid"]
    assert abs(row["n_test"] - 0.2 * row["n_valid"]) <= 4 * math.sqrt(0.16 * row["n_valid"]) + 5
    assert row["n_scored"] <= row["n_test"]
    preds = rj.als_predict_holdout(spark, sf001)
    err = preds.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
    assert math.isclose(err, row["rmse"], rel_tol=1e-6)
    assert preds.count() == row["n_scored"]


def test_recommendation_jobs_laws(spark, sf001):
    users = rj.recommend_all_users(spark, sf001)
    per_user = users.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("mx"))
    assert per_user.where("n != 10 OR mx != 10").count() == 0
    subset = rj.recommend_user_subset(spark, sf001)
    chosen = subset.where("side = 'user'").select(F.col("id").alias("user_id"), "rank", F.col("other_id").alias("movie_id"))
    full = users.join(chosen.select("user_id").distinct(), "user_id").select("user_id", "rank", "movie_id")
    assert sorted(chosen.collect()) == sorted(full.collect())
    movies = rj.recommend_all_movies(spark, sf001)
    assert movies.groupBy("movie_id").count().where("count != 10").count() == 0


def test_top_n_exact_with_identical_vectors(spark):
    # Made-up ratings: movies 100..129 are each rated only by user 0 with 4.0,
    # so they end up with identical factors and tie for every user.
    df, _ = _planted(spark, seed=3)
    extra = spark.createDataFrame([(0, m, 4.0) for m in range(100, 130)], "user_id long, movie_id long, rating double")
    model = recommend.fit_als(df.unionByName(extra), rank=3, max_iter=5, reg_param=0.05, seed=0)
    users = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"], dtype=np.float64) for r in model.itemFactors.collect()}
    got: dict[int, list] = {}
    for r in recommend.top_n(model, 5, "user").collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"]))
    for uid, u in users.items():
        scored = sorted(((float(sum(a * b for a, b in zip(u, v))), i) for i, v in items.items()), key=lambda t: (-t[0], t[1]))
        want = [i for _, i in scored[:5]]
        have = [i for _, i in sorted(got[uid])]
        # Scores within float noise of each other may order differently; identical vectors may not.
        if want != have:
            ws = {i: s for s, i in scored}
            assert [round(ws[i], 9) for i in want] == [round(ws[i], 9) for i in have]
    by_movie = recommend.top_n(model, 5, "movie").groupBy("movie_id").count()
    assert by_movie.where("count != 5").count() == 0


def test_rows_keep_their_side_when_the_table_is_rewritten_or_grows(spark, sf0001, tmp_path):
    ratings = read_table(spark, sf0001, "ratings")
    before = rj.ratings_train_test_split(spark, sf0001)
    sample = sampling_jobs.ratings_sample(spark, sf0001)
    added = spark.createDataFrame([(10**6 + i, 5, 4.0, 1_700_000_000) for i in range(50)], "user_id long, movie_id long, rating double, rated_at long")
    folder = str(tmp_path)
    ratings.unionByName(added).repartition(3).write.parquet(f"{folder}/ratings.parquet")
    after = rj.ratings_train_test_split(spark, f"file://{folder}")
    assert before.exceptAll(after).isEmpty() and after.count() == before.count() + 50
    assert sample.exceptAll(sampling_jobs.ratings_sample(spark, folder)).isEmpty()


def test_ids_of_any_size_get_recommendations(spark):
    df, _ = _planted(spark, seed=4)
    far = df.select((F.col("user_id") + 2**40).alias("user_id"), (F.col("movie_id") - 2**40).alias("movie_id"), "rating")
    near, moved = (recommend.fit_als(rows, rank=3, max_iter=3, reg_param=0.05, seed=0) for rows in (df, far))
    want = {(r[0] + 2**40, r[1], r[2] - 2**40) for r in recommend.top_n(near, 3).collect()}
    assert {tuple(r)[:3] for r in recommend.top_n(moved, 3).collect()} == want
    assert recommend.predict(moved, far).count() == df.count()


def test_top_n_without_excluded_pairs(spark):
    # Made-up factors: whole numbers, so that scores are exact and often tie; movies 0..39 share ten vectors.
    rng = np.random.default_rng(5)
    users = {i: [float(x) for x in rng.integers(-3, 4, 2)] for i in range(30)}
    movies = {i: [float(i % 10 - 4), float(i % 3)] for i in range(40)}
    tables = [spark.createDataFrame(list(t.items()), "id long, features array<float>") for t in (users, movies)]
    out = {(u, m) for u in users for m in movies if rng.random() < u / 30}
    exclude = spark.createDataFrame(sorted(out), "user_id long, movie_id long")
    got = recommend.top_n(recommend.FactorModel(*tables, 2), 5, "user", exclude=exclude).collect()
    want = []
    for u, a in users.items():
        scored = sorted((-sum(x * y for x, y in zip(a, b)), m) for m, b in movies.items() if (u, m) not in out)
        want += [(u, rank, m, -s) for rank, (s, m) in enumerate(scored[:5], 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_recommendation_lists_against_plain_python(spark, sf0001):
    t = rj.trained(spark, sf0001, rj.SERVICE)
    rows = t.split.collect()
    users = {r["id"]: np.array(r["features"], dtype=float) for r in t.model.userFactors.collect()}
    movies = {r["id"]: np.array(r["features"], dtype=float) for r in t.model.itemFactors.collect()}
    seen, liked, count = {}, {}, {}
    for r in rows:
        if r["split"] == "train":
            seen.setdefault(r["user_id"], set()).add(r["movie_id"])
            count[r["movie_id"]] = count.get(r["movie_id"], 0) + 1
    for r in rows:
        if r["split"] == "test" and r["rating"] >= 4 and r["user_id"] in users and r["movie_id"] not in seen[r["user_id"]]:
            liked.setdefault(r["user_id"], set()).add(r["movie_id"])
    shares = {"model": [], "popular": []}
    for u, wanted in liked.items():
        free = [m for m in movies if m not in seen[u]]
        lists = {"model": sorted(free, key=lambda m: (-(users[u] @ movies[m]), m)), "popular": sorted(free, key=lambda m: (-count[m], m))}
        for method, order in lists.items():
            hits = len(wanted & set(order[:10]))
            shares[method].append((hits > 0, hits / 10, hits / len(wanted)))
    got = {r["method"]: tuple(r)[1:] for r in rj.recommendation_list_eval(spark, sf0001).collect()}
    for method, each in shares.items():
        assert got[method][0] == len(liked) and np.allclose(got[method][1:], np.mean(each, axis=0))


def test_current_ratings(spark, sf001, odd, compare_with_sql):
    for folder in (sf001, odd):
        compare_with_sql(rj.current_ratings(spark, folder), folder, rj.CURRENT_RATINGS_SQL)


def test_top_n_lists_leave_a_task_only_once(spark, monkeypatch):
    monkeypatch.setattr(recommend, "CLASSES_AT_ONCE", 16)
    rng = np.random.default_rng(8)
    users, movies = rng.normal(size=(40, 3)).round(1), rng.normal(size=(900, 3)).round(1)
    movies[500:600] = movies[0]
    users[7] = 0  # all movies tie
    ids = [int(i) for i in rng.permutation(900)]
    batch = lambda is_key, i, w, f: pa.RecordBatch.from_pydict(
        {"_is_key": [is_key] * len(i), "id": i, "weight": [w] * len(i), "features": f.tolist()})
    out = pa.Table.from_batches(recommend._best_classes(iter([batch(True, list(range(40)), 5, users), batch(False, ids, 1, movies)])))
    assert out.num_rows == 40 * 5
    kept = {}
    for row in out.to_pylist():
        kept.setdefault(row["_k"], []).append(row["_c"])
    for k in range(40):
        scores = np.round(movies @ users[k], 9)
        assert sorted(-np.round(movies[ids.index(c)] @ users[k], 9) for c in kept[k]) == sorted(-scores)[:5]
    assert sorted(kept[7]) == [0, 1, 2, 3, 4]


def test_top_n_over_several_groups_and_slices(spark, monkeypatch):
    monkeypatch.setattr(recommend, "TASK_KEYS", 20)
    monkeypatch.setattr(recommend, "TASK_CLASSES", 30)
    rng = np.random.default_rng(2)
    users, movies = rng.normal(size=(70, 4)), rng.normal(size=(100, 4))
    tables = [spark.createDataFrame([(k, f.tolist()) for k, f in enumerate(t)], "id long, features array<float>") for t in (users, movies)]
    got = {}
    for r in recommend.top_n(recommend.FactorModel(*tables, 4), 6, "user").orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append(r["movie_id"])
    scores = users.astype(np.float32).astype(float) @ movies.astype(np.float32).astype(float).T
    assert got == {k: np.argsort(-scores[k])[:6].tolist() for k in range(70)}


def test_fit_stores_its_factors_after_each_iteration(spark):
    train = spark.createDataFrame([(u, m, float(u * m % 5)) for u in range(9) for m in range(7)], "user_id long, movie_id long, rating double")
    shared_dir(spark)  # sets the checkpoint folder
    jobs = []
    for iterations in (1, 5):
        spark.sparkContext.setJobGroup(f"fit-{iterations}", "")
        recommend.fit_als(train, rank=2, max_iter=iterations)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit-{iterations}")))
    spark.sparkContext.setJobGroup("", "")
    assert jobs[1] >= jobs[0] + 4


def test_vectors_are_sent_to_few_groups_of_keys():
    # Ten places for each of five million keys, half a million vectors to choose from, twelve tasks at once.
    groups, slices = recommend._dealing(5_000_000, 50_000_000, 500_000, 12)
    assert (groups, slices) == (12, 1)
