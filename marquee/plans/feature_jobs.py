"""Feature statistics and scaling over the classification set (measurements)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import features
from marquee.session import read_table

BINARIZE_THRESHOLD = 1.5


def _measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measurements")


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class and number of features."""
    return features.profile(_measurements(spark, folder))


FEATURE_PROFILE_SQL = """
SELECT label, COUNT(*) AS n_rows, CAST(MAX(len(features)) AS INTEGER) AS n_features
FROM measurements GROUP BY label
"""


def feature_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum and range of every feature."""
    return features.per_feature(_measurements(spark, folder)).select(
        "feature", "feature_min", "feature_max", "feature_range"
    )


_CELLS = """
cells AS (SELECT CAST(i - 1 AS INTEGER) AS feature, features[i] AS x
          FROM (SELECT features, unnest(generate_series(1, len(features))) AS i FROM measurements))
"""

FEATURE_RANGES_SQL = f"""
WITH {_CELLS}
SELECT feature, MIN(x) AS feature_min, MAX(x) AS feature_max, MAX(x) - MIN(x) AS feature_range
FROM cells GROUP BY feature
"""


def feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population standard deviation of every feature."""
    return features.per_feature(_measurements(spark, folder)).select("feature", "mean", "std")


FEATURE_MOMENTS_SQL = f"""
WITH {_CELLS}
SELECT feature, AVG(x) AS mean, STDDEV_POP(x) AS std FROM cells GROUP BY feature
"""


def binarize_features(spark: SparkSession, folder: str, threshold: float = BINARIZE_THRESHOLD) -> DataFrame:
    """Every feature as 1.0 above the threshold, else 0.0."""
    m = _measurements(spark, folder)
    return m.select("sample_id", features.binarize("features", threshold).alias("features"))


BINARIZE_FEATURES_SQL = """
SELECT sample_id, list_transform(features, lambda x: CASE WHEN x > 1.5 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS features
FROM measurements
"""


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature scaled to zero mean and unit population variance."""
    m = _measurements(spark, folder)
    return features.standardize(m, features.fit_stats(m)).select("sample_id", "features")


_STATS = f"""
{_CELLS},
stats AS (SELECT feature, MIN(x) AS lo, MAX(x) AS hi, AVG(x) AS mu, STDDEV_POP(x) AS sd FROM cells GROUP BY feature),
rows_ AS (SELECT sample_id, CAST(i - 1 AS INTEGER) AS feature, features[i] AS x
          FROM (SELECT sample_id, features, unnest(generate_series(1, len(features))) AS i FROM measurements))
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {_STATS}
SELECT sample_id, list(CASE WHEN sd > 0 THEN (x - mu) / sd ELSE 0.0 END ORDER BY r.feature) AS features
FROM rows_ r JOIN stats s ON r.feature = s.feature GROUP BY sample_id
"""


def min_max_scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature scaled to [0, 1] with the set's minimum and maximum."""
    m = _measurements(spark, folder)
    return features.min_max_scale(m, features.fit_stats(m)).select("sample_id", "features")


MIN_MAX_SCALE_FEATURES_SQL = f"""
WITH {_STATS}
SELECT sample_id, list(CASE WHEN hi > lo THEN (x - lo) / (hi - lo) ELSE 0.0 END ORDER BY r.feature) AS features
FROM rows_ r JOIN stats s ON r.feature = s.feature GROUP BY sample_id
"""


def normalize_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature vector scaled to unit L1 and unit L2 norm."""
    m = _measurements(spark, folder)
    return m.select(
        "sample_id",
        features.normalize("features", 1).alias("l1"),
        features.normalize("features", 2).alias("l2"),
    )


NORMALIZE_ROWS_SQL = """
SELECT sample_id,
       list_transform(features, lambda x: CASE WHEN n1 > 0 THEN x / n1 ELSE 0.0 END) AS l1,
       list_transform(features, lambda x: CASE WHEN n2 > 0 THEN x / n2 ELSE 0.0 END) AS l2
FROM (SELECT sample_id, features,
             list_sum(list_transform(features, lambda x: abs(x))) AS n1,
             sqrt(list_sum(list_transform(features, lambda x: x * x))) AS n2
      FROM measurements)
"""
