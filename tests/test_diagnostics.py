"""Tests for price spikes, feature drift and returns after fees on synthetic data with known results."""

import numpy as np
import pytest

from tests import made_up
from tests.made_up import at
from tests.support import to_sorted_pandas, records
from wickline import plans
from wickline.sources.tables import CANDLE_FEED, PREDICTION_RECORDS, PRICE_TICKS


def test_price_spikes_flags_isolated_outliers_but_not_level_shifts(spark, tmp_path):
    prices = [900, 10, 100, None, 11, 0, 12, 36, 12, 120, float("nan"), 121, 1]
    data_dir = made_up.write_source_rows(
        tmp_path,
        PRICE_TICKS,
        [(n, "A", at(n), p, 1, at(n)) for n, p in enumerate(prices)] * 2,
    )
    spikes_df = plans.price_spikes(spark, data_dir).select(
        "tick_id", "previous_price", "next_price", "ratio"
    )
    assert records(spikes_df, "tick_id") == [
        (1, 900, 100, 0.1),
        (2, 10, 11, 100 / 11),
        (5, 11, 12, 0),
    ]
    with pytest.raises(ValueError):
        plans.price_spikes(spark, data_dir, factor=1)


def test_fees_apply_when_prediction_changes_or_is_missing(spark, tmp_path):
    made_up.write_source_rows(
        tmp_path, CANDLE_FEED, made_up.bars("A", [100, 110, 121, 133.1, 50, 40])
    )
    predictions = [
        (0, "down"),
        (0, "up"),
        (1, "up"),
        (2, "down"),
        (4, "down"),
        (5, "up"),
        (9, "up"),
    ]
    prediction_records = [
        made_up.make_record(
            n,
            "A",
            n,
            prediction=direction,
            latest_candle_time=at(60 * bar_index).isoformat(),
        )
        for n, (bar_index, direction) in enumerate(predictions)
    ]
    data_dir = made_up.write_source_rows(
        tmp_path, PREDICTION_RECORDS, prediction_records
    )
    (row,) = records(plans.returns_after_fees(spark, data_dir, fee=0.01))
    assert row == pytest.approx(("A", 4, 3, 0.3, 0.24, 0.05))


def test_feature_drift_detects_volatility_increase(spark, tmp_path):
    log_returns = np.random.default_rng(1).normal(0, 0.002, 1049) * np.repeat(
        [1, 5], [649, 400]
    )
    data_dir = made_up.write_source_rows(
        tmp_path, CANDLE_FEED, made_up.bars("A", 100 * np.exp(log_returns.cumsum()))
    )
    drift = to_sorted_pandas(plans.feature_drift(spark, data_dir)).set_index("feature")
    assert set(zip(drift.n_train, drift.n_test)) == {(600, 400)}
    assert (
        drift.spread_ratio["ret_1"] == pytest.approx(5, rel=0.15)
        and drift.mean_shift["volatility_30"] > 10
    )
    assert abs(drift.mean_shift["hour_sin"]) < 0.1
    assert set(drift.index[drift.mean_shift.isna()]) == {
        "taker_buy_ratio",
        "volume_z_20",
    }
