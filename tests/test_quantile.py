"""The exact quantile by bucket refinement equals the interpolated sorted-position quantile."""

import numpy as np
import pytest

from millsense.operators.common import exact_quantile


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.96, 1.0])
def test_matches_numpy(spark, q):
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), [np.nan]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "s double")
    expected = float(np.quantile(values[~np.isnan(values)], q))
    assert exact_quantile(df, "s", q, buckets=8, max_collect=40) == pytest.approx(expected, rel=1e-12, abs=1e-15)


def test_single_value_and_empty(spark):
    df = spark.createDataFrame([(2.0,)] * 7, "s double")
    assert exact_quantile(df, "s", 0.96) == 2.0
    assert exact_quantile(df.where("s > 5"), "s", 0.5) is None


def test_ranks_at_both_ends_of_the_range_need_no_large_collect(spark):
    df = spark.range(2000).selectExpr("double(id % 2) AS s")
    assert exact_quantile(df, "s", 0.5, buckets=8, max_collect=10) == 0.5
