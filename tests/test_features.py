"""Feature statistics and scaling: the 3 x 3 worked example and SQL statements."""

from __future__ import annotations

import pytest
from marquee.plans import feature_jobs as jobs

MATRIX = [(1, [2.2, 5.9, -1.8]), (2, [5.4, -3.2, -5.1]), (3, [-1.9, 4.2, 3.2])]
EXPECTED = {
    "binarize": [[1, 1, 0], [1, 0, 0], [0, 1, 1]],
    "standardize": [
        [0.10040991, 0.91127074, -0.16607709],
        [1.171449, -1.39221918, -1.1332319],
        [-1.27185891, 0.48094844, 1.29930899],
    ],
    "min_max": [[0.56164384, 1, 0.39759036], [1, 0, 0], [0, 0.81318681, 1]],
    "l1": [
        [0.22222222, 0.5959596, -0.18181818],
        [0.39416058, -0.23357664, -0.37226277],
        [-0.20430108, 0.4516129, 0.34408602],
    ],
    "l2": [
        [0.3359268, 0.90089461, -0.2748492],
        [0.6676851, -0.39566524, -0.63059148],
        [-0.33858465, 0.74845029, 0.57024784],
    ],
}


def _close(got, want):
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert abs(a - b) < 1e-6, (got, want)


CASES = [
    (jobs.feature_profile, jobs.FEATURE_PROFILE_SQL),
    (jobs.feature_ranges, jobs.FEATURE_RANGES_SQL),
    (jobs.feature_moments, jobs.FEATURE_MOMENTS_SQL),
    (jobs.binarize_features, jobs.BINARIZE_FEATURES_SQL),
    (jobs.standardize_features, jobs.STANDARDIZE_FEATURES_SQL),
    (jobs.min_max_scale_features, jobs.MIN_MAX_SCALE_FEATURES_SQL),
    (jobs.normalize_rows, jobs.NORMALIZE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, compare_with_sql, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql, job.__name__)
