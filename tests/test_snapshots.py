"""Tests comparing the point-in-time training set with features rebuilt from each bar's as-of snapshot."""

import pandas as pd
import pyarrow.parquet as pq

from tests import brute_force, made_up
from tests.made_up import at
from tests.support import assert_same_rows, to_sorted_pandas, sample
from wickline import jobs, plans
from wickline.operators.features import FEATURES
from wickline.runtime import SERIES_ROWS
from wickline.sources.tables import CANDLE_FEED


def assert_matches_snapshots(result, feed, bars, base_dir):
    """Assert that each `(symbol, open_time)` bar matches features rebuilt from the feed as of its `known_at` time."""
    for i, (symbol, open_time) in enumerate(bars):
        symbol_rows = [row for row in feed if row["symbol"] == symbol]
        closed_versions = (
            row
            for row in symbol_rows
            if row["open_time"] == open_time and row["received_at"] > row["close_time"]
        )
        known_at = min(row["received_at"] for row in closed_versions)
        snapshot_dir = made_up.write_source_rows(
            base_dir / str(i),
            CANDLE_FEED,
            [row for row in symbol_rows if row["received_at"] <= known_at],
        )
        expected, actual = (
            rows[(rows.symbol == symbol) & (rows.open_time == open_time)].reset_index()
            for rows in (brute_force.feature_rows(snapshot_dir), result)
        )
        assert actual.known_at.tolist() == [known_at] * len(expected)
        pd.testing.assert_frame_equal(
            actual[["close", *FEATURES]],
            expected[["close", *FEATURES]],
            rtol=1e-9,
            atol=1e-9,
        )


def test_matches_feature_table_without_late_or_revised_bars(spark, tmp_path):
    data_dir = made_up.write_source_rows(
        tmp_path,
        CANDLE_FEED,
        made_up.bars("A", made_up.random_walk(1300, 1)) + made_up.bars("B", [1], 2000),
    )
    result_df = jobs.point_in_time_training_set(spark, data_dir).drop("known_at")
    assert_same_rows(
        result_df, plans.feature_table(spark, data_dir).select(*result_df.columns)
    )


def test_late_bars_and_revisions_are_excluded_until_received(spark, tmp_path):
    feed = made_up.bars("A", made_up.random_walk(90, 2))
    feed[55] |= {"received_at": at(61 * 60)}
    feed[80] |= {"received_at": at(80 * 60)}
    feed += [
        feed[58] | {"candle_id": 100, "close": 150, "received_at": at(65 * 60 + 1)},
        feed[62] | {"candle_id": 101, "open": None, "received_at": at(70 * 60)},
        feed[63] | {"candle_id": -1, "close": 1, "received_at": at(70 * 60)},
        feed[64],
    ]
    result = to_sorted_pandas(
        jobs.point_in_time_training_set(
            spark, made_up.write_source_rows(tmp_path, CANDLE_FEED, feed)
        )
    )
    assert_matches_snapshots(
        result,
        feed,
        [("A", at(60 * n)) for n in (48, 55, 58, 59, 60, 64, 65, 69, 81)],
        tmp_path,
    )
    assert at(80 * 60) not in set(result.open_time)
    assert result[result.target_up.isna()][
        ["open_time", "label_known"]
    ].to_numpy().tolist() == [[at(62 * 60), False]]


def test_split_series_lookback_skips_any_number_of_late_bars(spark, tmp_path, limit):
    limit(SERIES_ROWS, 600)
    feed = made_up.bars("A", made_up.random_walk(3300, 3))
    feed[100:3200] = [bar | {"received_at": at(4000 * 60)} for bar in feed[100:3200]]
    result = to_sorted_pandas(
        jobs.point_in_time_training_set(
            spark, made_up.write_source_rows(tmp_path, CANDLE_FEED, feed)
        )
    )
    assert len(result) == result.open_time.nunique() == 3300 - 49
    assert_matches_snapshots(
        result, feed, [("A", at(60 * n)) for n in (99, 3199, 3200, 3299)], tmp_path
    )


def test_sample_bars_with_largest_lookahead_bias_match_snapshots(spark, tmp_path):
    feed = pq.read_table(CANDLE_FEED.path(sample("sf0.01"))).to_pylist()
    result = to_sorted_pandas(jobs.point_in_time_training_set(spark, sample("sf0.01")))
    joined = result.merge(
        brute_force.feature_rows(sample("sf0.01")), on=["symbol", "open_time"]
    )
    largest_diffs = joined.assign(
        change=(joined.rsi_14_x - joined.rsi_14_y).abs()
    ).nlargest(6, "change")
    assert largest_diffs.change.min() > 1
    assert_matches_snapshots(
        result, feed, zip(largest_diffs.symbol, largest_diffs.open_time), tmp_path
    )
