"""Tests that approximate quantiles are within their rank error of the exact quantiles."""

import math

import numpy as np

from tests import brute_force
from tests.support import to_sorted_pandas, sample
from wickline import plans
from wickline.sources.tables import PRICE_TICKS


def assert_within_rank_error(estimate, values, quantile, rank_error):
    if values.empty:
        assert np.isnan(estimate)
        return
    values, margin = np.sort(values), rank_error * len(values) + 1
    ranks = np.clip(
        [
            math.floor(quantile * len(values) - margin),
            math.ceil(quantile * len(values) + margin),
        ],
        1,
        len(values),
    )
    assert values[ranks[0] - 1] - 1e-9 <= estimate <= values[ranks[1] - 1] + 1e-9


def test_feature_quantiles_are_within_rank_error(spark):
    features = brute_force.feature_rows(sample("sf0.01"))
    result = to_sorted_pandas(
        plans.feature_quantiles_approx(spark, sample("sf0.01")),
        "feature",
        "percent_point",
    )
    assert len(result) == 28 * 7 and set(result.n_rows) == {len(features)}
    assert result.groupby("feature").estimate.is_monotonic_increasing.all()
    for row in result.itertuples():
        assert_within_rank_error(
            row.estimate, features[row.feature], row.percent_point / 100, 0.002
        )


def test_tick_timing_quantiles_are_within_rank_error(spark, layout):
    feed = to_sorted_pandas(PRICE_TICKS.read(spark, sample("sf0.01")), "ts", "tick_id")
    ticks = feed.dropna(subset="ts").drop_duplicates(["symbol", "ts"])
    result = to_sorted_pandas(
        plans.tick_timing_approx(spark, sample("sf0.01"))
    ).set_index("symbol")
    assert result.n_ticks.to_dict() == ticks.symbol.value_counts().to_dict()
    for symbol, rows in ticks.groupby("symbol"):
        durations = {
            "spacing": rows.ts.diff().dropna(),
            "delay": rows.received_at - rows.ts,
        }
        for column in result.columns[1:]:
            metric, percentile = column.split("_p")
            milliseconds = durations[metric] / np.timedelta64(1, "ms")
            assert_within_rank_error(
                result.at[symbol, column], milliseconds, int(percentile) / 100, 0.005
            )
