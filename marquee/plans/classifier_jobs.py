"""Classification jobs over the measurements and flowers tables.

Splits (all exact-size and repeatable, see ``operators.sampling``):

* stratified: a quarter of each label, seed 42 (seed 66 for the k sweep);
* uniform: ceil(n / 4) rows chosen without stratification, seed 0 (seed 42
  for the flowers).

Fitted models are kept for the session, so the inspection queries (weights,
importances, tree structure) read the very models the evaluation queries
fitted.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import boosting, classify, features, full_tree, neighbours, network, sampling
from marquee.session import fresh_dir, let_go, read_table, stable_dir, table_stamp

log = logging.getLogger(__name__)

TEST_SHARE = 0.25
LOGISTIC_CS = [0.01, 1.0, 100.0]
SVM_CS = [1.0, 50.0]
RBF_COMPONENTS = 512
RBF_SEED = 0
KNN_APPROX_PROBE = 3

_CACHE: dict[tuple, object] = {}


def _cached(spark: SparkSession, folder: str, name: str, build):
    stamps = [table_stamp(spark, folder, table) for table in ("measurements", "flowers")]
    key = (spark.sparkContext.applicationId, *stamps, name)
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def _n_features(df: DataFrame) -> int:
    return int(df.agg(F.max(F.size("features"))).first()[0] or 0)


# Bytes of feature data in one partition of a training frame: at most, and at least where that occupies more cores.
FIT_PARTITION_BYTES, LEAST_PARTITION_BYTES = 32 << 20, 2 << 20


def _spread(rows: DataFrame, id_col: str, n_rows: int, width: int) -> DataFrame:
    """Rows in even partitions for passes over ``width`` numbers a row.

    Every optimiser iteration is one pass with one task per partition, so a
    small table fits fastest in one partition, a larger one in as many as there
    are cores, and a very large one in partitions of bounded size. What a
    partition holds, and in which order, depends on the ids only.
    """
    size = n_rows * (8 * width + 64)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    wanted = max(-(-size // FIT_PARTITION_BYTES), min(size // LEAST_PARTITION_BYTES, cores))
    if wanted <= 1:
        return rows.coalesce(1)
    return rows.repartition(wanted, id_col).sortWithinPartitions(id_col)


def _settled(split: DataFrame, id_col: str) -> DataFrame:
    """Persist a split for repeated fitting passes, spread by its size."""
    n_rows, width = split.agg(F.count(F.lit(1)), F.max(F.size("features"))).first()
    return _spread(split, id_col, n_rows, width or 0).persist(StorageLevel.MEMORY_AND_DISK)


def stratified_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    def build():
        m = read_table(spark, folder, "measurements")
        s = sampling.exact_share_split(m, ["sample_id"], TEST_SHARE, seed, strata=["label"], rounding="round")
        return _settled(s, "sample_id")

    return _cached(spark, folder, f"stratified-{seed}", build)


def uniform_split(spark: SparkSession, folder: str, table: str = "measurements", id_col: str = "sample_id",
                  seed: int = 0) -> DataFrame:
    def build():
        df = read_table(spark, folder, table)
        s = sampling.exact_share_split(df, [id_col], TEST_SHARE, seed, rounding="ceil")
        return _settled(s, id_col)

    return _cached(spark, folder, f"uniform-{table}-{seed}", build)


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Each measurement's side of the stratified 75/25 holdout."""
    return stratified_split(spark, folder).select("sample_id", "label", "split")


# Nearest neighbours ---------------------------------------------------------------


def _knn(spark: SparkSession, folder: str, split: DataFrame, k: int, tag: str, probe=None) -> DataFrame:
    def build():
        # Distance work is per row, so spread the rows over at least the cluster's parallelism.
        spread = max(split.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
        rows_all = split.repartition(spread)
        # Exact search leaves out few cells here, so it fares better with fewer, larger ones.
        density = 0.25 if probe is None else 1.0
        index = neighbours.build_index(_train(rows_all), "sample_id", "label", density=density)
        rows = rows_all if probe is None else rows_all.where(F.col("split") == "test")
        return neighbours.nearest(index, rows, "sample_id", k, probe=probe).persist(StorageLevel.MEMORY_AND_DISK)

    return _cached(spark, folder, f"knn-{tag}-{k}-{probe}", build)


def knn_classify(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Majority vote of the k nearest train rows, for every row."""
    split = stratified_split(spark, folder)
    votes = neighbours.vote(_knn(spark, folder, split, k, "strat42"), "sample_id")
    out = split.select("sample_id", "split", "label").join(votes, "sample_id")
    out = out.withColumn("correct", F.col("predicted") == F.col("label"))
    acc = out.agg(
        F.avg(F.when(F.col("split") == "train", F.col("correct").cast("double"))).alias("train"),
        F.avg(F.when(F.col("split") == "test", F.col("correct").cast("double"))).alias("test"),
    ).first()
    log.info("knn k=%d: train accuracy %s, test accuracy %s", k, acc["train"], acc["test"])
    return out.select("sample_id", "split", "label", F.col("predicted").cast("int"), "correct")


def knn_classify_approx(spark: SparkSession, folder: str, k: int = 5, probe: int = KNN_APPROX_PROBE) -> DataFrame:
    """k-NN for test rows with neighbours searched in the nearest few cells only."""
    split = stratified_split(spark, folder)
    votes = neighbours.vote(_knn(spark, folder, split, k, "strat42", probe=probe), "sample_id")
    out = split.where(F.col("split") == "test").select("sample_id", "label").join(votes, "sample_id")
    return out.select(
        "sample_id", "label", F.col("predicted").cast("int"), (F.col("predicted") == F.col("label")).alias("correct")
    )


def knn_k_sweep(spark: SparkSession, folder: str, ks: tuple[int, ...] = tuple(range(1, 11))) -> DataFrame:
    """Train and test accuracy of k-NN voting for each k; flags the best k."""
    split = stratified_split(spark, folder, seed=66)
    near = _knn(spark, folder, split, max(ks), "strat66")
    votes = neighbours.vote_each_k(near, "sample_id", list(ks))
    judged = votes.join(split.select("sample_id", "label", "split"), "sample_id")
    correct = (F.col("predicted") == F.col("label")).cast("double")
    acc = judged.groupBy("k").agg(
        F.avg(F.when(F.col("split") == "train", correct)).alias("train_accuracy"),
        F.avg(F.when(F.col("split") == "test", correct)).alias("test_accuracy"),
    )
    best = Window.orderBy(F.desc("test_accuracy"), F.asc("k"))  # at most len(ks) rows
    return acc.withColumn("best_k", F.row_number().over(best) == 1).select(
        "k", "train_accuracy", "test_accuracy", "best_k"
    )


# Logistic regression --------------------------------------------------------------


def _logistic_models(spark: SparkSession, folder: str) -> dict[float, object]:
    split = stratified_split(spark, folder)
    return _cached(spark, folder, "logistic", lambda: classify.fit_logistic_path(_train(split), LOGISTIC_CS))


def logistic_regression_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test accuracy of L2 logistic regression at C = 0.01, 1, 100."""
    split = stratified_split(spark, folder)
    parts = []
    for c, model in _logistic_models(spark, folder).items():
        acc = classify.accuracy_by_split(classify.predict(model, split))
        parts.append(acc.select(F.lit(c).alias("c"), "train_accuracy", "test_accuracy"))
    return _union(parts)


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature weight (feature -1: intercept) of each logistic model."""
    return _coefficients(spark, _logistic_models(spark, folder))


def _coefficients(spark: SparkSession, models: dict[float, classify.LogisticModel]) -> DataFrame:
    rows = []
    for c, model in models.items():
        rows += [(c, i, float(w)) for i, w in enumerate(model.weights)]
        rows.append((c, -1, float(model.intercept)))
    return spark.createDataFrame(rows, "c double, feature int, coefficient double")


def logistic_l1_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature weight (feature -1: intercept) of L1 logistic models; ``selected`` weights are not 0.

    The train and test accuracy of every model is logged.
    """
    split = stratified_split(spark, folder)
    models = _cached(spark, folder, "logistic-l1", lambda: classify.fit_logistic_path(
        _train(split), LOGISTIC_CS, fit=classify.fit_logistic_l1))
    for c, model in models.items():
        accuracy = classify.accuracy_by_split(classify.predict(model, split)).first()
        log.info("L1 logistic C=%s: train accuracy %s, test accuracy %s", c, *accuracy)
    selected = F.when(F.col("feature") >= 0, F.col("coefficient") != 0)
    return _coefficients(spark, models).withColumn("selected", selected)


# Trees and forests ----------------------------------------------------------------


def _trees(spark: SparkSession, folder: str) -> dict[str, object]:
    split = stratified_split(spark, folder)
    return _cached(
        spark, folder, "trees",
        lambda: {"full": classify.fit_tree(_train(split), None), "depth4": classify.fit_tree(_train(split), 4)},
    )


def decision_tree_eval(spark: SparkSession, folder: str) -> DataFrame:
    """An unrestricted tree and a depth-4 tree: depth, leaves, accuracy."""
    split = stratified_split(spark, folder)
    parts = []
    for name, limit in (("full", None), ("depth4", 4)):
        model = _trees(spark, folder)[name]
        acc = classify.accuracy_by_split(classify.predict(model, split))
        parts.append(
            acc.select(
                F.lit(name).alias("tree"),
                F.lit(limit).cast("int").alias("depth_limit"),
                F.lit(int(model.depth)).alias("depth"),
                F.lit(int((model.numNodes + 1) // 2)).alias("n_leaves"),
                "train_accuracy",
                "test_accuracy",
            )
        )
    return _union(parts)


def _forest(spark: SparkSession, folder: str):
    split = uniform_split(spark, folder)
    return _cached(
        spark, folder, "forest",
        lambda: classify.fit_forest(_train(split), 100, _n_features(split), seed=0),
    )


def random_forest_eval(spark: SparkSession, folder: str) -> DataFrame:
    """A 100-tree random forest: train and test accuracy."""
    split = uniform_split(spark, folder)
    model = _forest(spark, folder)
    acc = classify.accuracy_by_split(classify.predict(model, split))
    return acc.select(F.lit(int(model.getNumTrees)).alias("n_trees"), "train_accuracy", "test_accuracy")


def tree_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-decrease importance of every feature in both trees and the forest."""
    d = _n_features(read_table(spark, folder, "measurements"))
    models = {
        "tree_full": _trees(spark, folder)["full"],
        "tree_depth4": _trees(spark, folder)["depth4"],
        "forest": _forest(spark, folder),
    }
    rows = []
    for name, model in models.items():
        imp = model.featureImportances.toArray()
        rows += [(name, i, float(imp[i]) if i < len(imp) else 0.0) for i in range(d)]
    return spark.createDataFrame(rows, "model string, feature int, importance double")


def tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-4 tree as a node table with feature and class names."""
    model = _trees(spark, folder)["depth4"]
    path = fresh_dir(spark, "tree_nodes")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "id", "prediction", "leftChild", "rightChild", F.col("split.featureIndex").alias("f"),
        F.col("split.leftCategoriesOrThreshold").alias("t"),
    )
    # The node table of one fitted tree is model-sized (at most 31 rows here).
    table = {r["id"]: r for r in nodes.collect()}
    depth = {0: 0}
    stack = [0]
    while stack:
        node = table[stack.pop()]
        for child in (node["leftChild"], node["rightChild"]):
            if child is not None and child >= 0:
                depth[child] = depth[node["id"]] + 1
                stack.append(child)
    rows = []
    for nid, r in sorted(table.items()):
        leaf = r["leftChild"] is None or r["leftChild"] < 0
        feat = None if leaf else int(r["f"])
        rows.append(
            (
                int(nid), depth[nid], leaf, feat, None if leaf else f"f{feat}",
                None if leaf else float(r["t"][0]), None if leaf else int(r["leftChild"]),
                None if leaf else int(r["rightChild"]), int(r["prediction"]) if leaf else None,
                f"class_{int(r['prediction'])}" if leaf else None,
            )
        )
    schema = (
        "node_id int, depth int, is_leaf boolean, feature int, feature_name string, threshold double, "
        "left int, right int, predicted_class int, class_name string"
    )
    return spark.createDataFrame(rows, schema)


# Neural network -------------------------------------------------------------------


def _standardized(split: DataFrame) -> DataFrame:
    stats = features.fit_stats(_train(split))
    return features.standardize(split, stats)


def _mlps(spark: SparkSession, folder: str) -> dict[str, object]:
    split = uniform_split(spark, folder)

    def build():
        d = _n_features(split)
        scaled = _standardized(split).persist(StorageLevel.MEMORY_AND_DISK)
        return {
            "raw": classify.fit_mlp(_train(split), d, 100, 2, 200, seed=42),
            "scaled": classify.fit_mlp(_train(scaled), d, 100, 2, 1000, seed=42),
            "_scaled_rows": scaled,
        }

    return _cached(spark, folder, "mlp", build)


def mlp_eval(spark: SparkSession, folder: str) -> DataFrame:
    """A 100-unit perceptron on raw and on standardised features."""
    split = uniform_split(spark, folder)
    mlps = _mlps(spark, folder)
    raw = classify.accuracy_by_split(classify.predict(mlps["raw"], split))
    scaled = classify.accuracy_by_split(classify.predict(mlps["scaled"], mlps["_scaled_rows"]))
    return raw.select(F.lit("raw").alias("variant"), "*").unionByName(
        scaled.select(F.lit("scaled").alias("variant"), "*")
    )


def mlp_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Input-to-hidden weights of the standardised-feature perceptron."""
    d = _n_features(uniform_split(spark, folder))
    w = classify.mlp_input_weights(_mlps(spark, folder)["scaled"], d, 100)
    rows = [(i, j, float(w[i, j])) for i in range(w.shape[0]) for j in range(w.shape[1])]
    return spark.createDataFrame(rows, "feature int, unit int, weight double")


def mlp_weight_penalty(spark: SparkSession, folder: str, alphas: tuple[float, ...] = (0.0001, 1.0)) -> DataFrame:
    """The network fitted with a weak and a strong penalty on its weights: loss, weights and accuracies."""
    split = uniform_split(spark, folder)
    scaled = _cached(spark, folder, "uniform-scaled", lambda: _standardized(split).persist(StorageLevel.MEMORY_AND_DISK))
    start = network.Network.start(_n_features(split), 100, 2, seed=42)

    def fit(alpha: float) -> tuple:
        fitted = network.fit_network(_train(scaled), start, alpha)
        lost, _, right, n = network.evaluate(fitted, _train(scaled))
        _, _, test_right, n_test = network.evaluate(fitted, scaled.where(F.col("split") == "test"))
        return alpha, lost / n, fitted.squared_weights(), right / n, test_right / n_test

    with ThreadPoolExecutor(max_workers=len(alphas)) as pool:
        rows = list(pool.map(fit, alphas))
    return spark.createDataFrame(rows, "alpha double, log_loss double, squared_weights double, train_accuracy double, test_accuracy double")


# Kernel SVM -----------------------------------------------------------------------


def _svm(spark: SparkSession, folder: str) -> dict:
    split = uniform_split(spark, folder)

    def build():
        d = _n_features(split)
        gamma = 1.0 / d
        rows = _spread(split, "sample_id", split.count(), RBF_COMPONENTS)  # mapped rows are much wider
        scaled = features.min_max_scale(rows, features.fit_stats(_train(split)))
        projection = classify.rbf_map(d, gamma, RBF_COMPONENTS, RBF_SEED)
        mapped = classify.rbf_features(scaled, projection).persist(StorageLevel.MEMORY_AND_DISK)
        models = classify.fit_linear_svm_path(_train(mapped), SVM_CS)
        mapped.unpersist()  # wide rows: scoring maps them anew in its one pass
        note = spark.createDataFrame(
            [("rbf_svm", f"random Fourier features: {RBF_COMPONENTS} components, gamma {gamma}, seed {RBF_SEED}")],
            "model string, approximation string",
        )
        note.write.mode("overwrite").parquet(stable_dir(spark, "model_notes/rbf_svm"))
        log.info("RBF kernel approximated by %d random Fourier features (gamma %s, seed %d)", RBF_COMPONENTS, gamma, RBF_SEED)
        return {"rows": mapped, "models": models}

    return _cached(spark, folder, "svm", build)


def rbf_svm_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian-kernel SVM (random Fourier features) at C = 1 and 50 on min-max scaled features."""
    svm = _svm(spark, folder)
    parts = []
    for c, model in svm["models"].items():
        acc = classify.accuracy_by_split(classify.predict(model, svm["rows"]))
        parts.append(acc.select(F.lit(c).alias("c"), "train_accuracy", "test_accuracy"))
    return _union(parts)


def svm_decision_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, sign, prediction and calibrated probability of the C = 1 SVM for test rows."""
    svm = _svm(spark, folder)
    scored = classify.predict(svm["models"][1.0], svm["rows"]).select(
        "sample_id", "label", "split", F.col("raw")[1].alias("margin")
    )
    platt = _cached(spark, folder, "platt", lambda: classify.fit_platt(_train(scored)))
    test = scored.where(F.col("split") == "test").select("sample_id", "label", "margin")
    probs = classify.platt_probability(platt, test)
    return probs.select(
        "sample_id", "margin", (F.col("margin") > 0).alias("positive"),
        F.when(F.col("margin") > 0, 1).otherwise(0).alias("predicted"), "probability",
    )


# Boosting -------------------------------------------------------------------------


def _booster(spark: SparkSession, folder: str) -> tuple[boosting.Booster, list[tuple]]:
    split = uniform_split(spark, folder, "flowers", "flower_id", seed=42)
    return _cached(spark, folder, "boosting", lambda: boosting.fit_boosting(split, "species"))


def boosting_class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Three-class boosted trees on the flowers: scores, probabilities, predicted class."""
    model, _ = _booster(spark, folder)
    test = uniform_split(spark, folder, "flowers", "flower_id", seed=42).where(F.col("split") == "test")
    scored = model.transform(test)
    # A species that no train row has gets the least score there is.
    at = {species: model.classes.index(species) if species in model.classes else None for species in (0, 1, 2)}
    each = lambda name, column, missing: [
        (F.lit(missing) if k is None else F.col(column)[k]).alias(f"{name}_{species}") for species, k in at.items()]
    best = F.array_position("probabilities", F.array_max("probabilities")).cast("int") - 1
    return scored.select("flower_id", "species", *each("score", "scores", float("-inf")), *each("prob", "probabilities", 0.0),
                         F.lit(model.classes)[best].cast("int").alias("predicted"))


def boosting_round_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Loss and accuracy of the boosted trees on train and test flowers after every round."""
    schema = "round int, " + ", ".join(f"{name} double" for name in boosting.LOSSES[1:])
    return spark.createDataFrame(_booster(spark, folder)[1], schema)


# Exact tree -----------------------------------------------------------------------


def full_tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of a tree over all measurements that is grown until no leaf can be divided."""
    return full_tree.full_tree(read_table(spark, folder, "measurements"))


# Comparison -----------------------------------------------------------------------


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each classifier family on the stratified split, raw and scaled."""
    return spark.createDataFrame(
        _cached(spark, folder, "comparison", lambda: _compared(spark, folder)),
        "model string, scaled boolean, train_accuracy double, test_accuracy double")


def _compared(spark: SparkSession, folder: str) -> list[tuple]:
    """The rows of ``model_comparison``; a model that no other job uses is let go as soon as it has been scored."""
    split = stratified_split(spark, folder)
    d = _n_features(split)
    scaled = _cached(spark, folder, "strat-scaled", lambda: _standardized(split).persist(StorageLevel.MEMORY_AND_DISK))

    def knn(rows: DataFrame, tag: str) -> DataFrame:
        votes = neighbours.vote(_knn(spark, folder, rows, 5, tag), "sample_id")
        return rows.join(votes.withColumnRenamed("predicted", "prediction"), "sample_id")

    def svm() -> DataFrame:
        rows = _spread(split, "sample_id", split.count(), RBF_COMPONENTS)
        mm = features.min_max_scale(rows, features.fit_stats(_train(split)))
        mapped = classify.rbf_features(mm, classify.rbf_map(d, 1.0 / d, RBF_COMPONENTS, RBF_SEED))
        mapped = mapped.persist(StorageLevel.MEMORY_AND_DISK)
        model = classify.fit_linear_svm(_train(mapped), 1.0)
        mapped.unpersist()
        return classify.predict(model, mapped)

    candidates = {
        ("forest100", False): lambda: classify.predict(classify.fit_forest(_train(split), 100, d, seed=0), split),
        ("knn5", False): lambda: knn(split, "strat42"),
        ("knn5", True): lambda: knn(scaled, "strat42-scaled"),
        ("logistic_c1", False): lambda: classify.predict(_logistic_models(spark, folder)[1.0], split),
        ("logistic_c1", True): lambda: classify.predict(classify.fit_logistic(_train(scaled), 1.0), scaled),
        ("tree_depth4", False): lambda: classify.predict(_trees(spark, folder)["depth4"], split),
        ("mlp100", True): lambda: classify.predict(classify.fit_mlp(_train(scaled), d, 100, 2, 1000, seed=42), scaled),
        ("svm_rbf_c1", True): svm,
    }

    def judge(candidate: tuple[str, bool]) -> tuple:
        return *candidate, *classify.accuracy_by_split(candidates[candidate]()).first()

    # The forest takes most of the driver's memory, so it is done before the others begin. Those run many small
    # passes each and share the cluster.
    forest, *others = candidates
    rows = [judge(forest)]
    let_go(spark)
    with ThreadPoolExecutor(max_workers=3) as pool:
        return rows + list(pool.map(judge, others))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
