"""Tests for candle resampling and history selection, using synthetic edge cases."""

from datetime import timedelta

import pytest

from tests import made_up
from tests.made_up import at
from tests.support import assert_same_rows, to_sorted_pandas, records, run_sql
from wickline import jobs, plans
from wickline.jobs.rejections import RejectedSymbolsError
from wickline.plain_sql import load_statement
from wickline.sources.tables import CANDLE_FEED, CHART_PAYLOADS, PRICE_TICKS, WATCHLIST

NAN, INFINITY = float("nan"), float("inf")


def write_ticks(data_dir, *ticks):
    """Write ticks for a single symbol from `(id, minute, price, volume)` tuples."""
    rows = [
        (tick_id, "A", None if minute is None else at(minute), *values, at(0))
        for tick_id, minute, *values in ticks
    ]
    return made_up.write_source_rows(data_dir, PRICE_TICKS, rows)


def test_resampling_handles_duplicate_unordered_and_invalid_ticks(spark, tmp_path):
    data_dir = write_ticks(
        tmp_path,
        *[
            (2, 5, 102, 20),
            (1, 0, 100, 10),
            (1, 0, 100, 10),
            (3, 5, 999, 77),
            (4, 10, 99, 30),
            (5, 15, 0, NAN),
        ],
        *[
            (6, 30, INFINITY, 55),
            (7, 45, None, 4),
            (8, 45, 1, 1),
            (9, 50, 105, 6),
            (10, None, 1, 1),
        ],
    )
    close_offset = timedelta(milliseconds=-1)
    assert records(plans.candles_15m(spark, data_dir), "open_time") == [
        ("A", at(0), 100, 102, 99, 99, 60, at(15) + close_offset, 0, 30, 2970),
        ("A", at(15), 0, 0, 0, 0, 0, at(30) + close_offset, 0, 0, 0),
        ("A", at(45), 105, 105, 105, 105, 10, at(60) + close_offset, 0, 5, 525),
    ]


def test_nonstandard_intervals_align_to_first_midnight_even_before_epoch(
    spark, tmp_path
):
    midnight = -20_000 * 1440
    write_ticks(
        tmp_path,
        (1, midnight + 600, None, 1),
        (2, midnight + 1441, 5, 1),
        (3, midnight + 1442, 6, 1),
    )
    data_dir = made_up.write_source_rows(tmp_path, WATCHLIST, [("A", None, "7m")])
    candles_df = plans.candles_requested_interval(spark, data_dir).select(
        "open_time", "close"
    )
    assert records(candles_df, "open_time") == [
        (at(midnight + 1435), 5),
        (at(midnight + 1442), 6),
    ]


def test_intervals_must_evenly_divide_a_day_and_larger_intervals(spark, tmp_path):
    data_dir = write_ticks(tmp_path)
    for intervals in ([7], [60, 90]):
        with pytest.raises(ValueError):
            plans.candles_multi_timeframe(spark, data_dir, widths=intervals)


def test_ticks_join_to_overlapping_bars_of_any_duration(spark, tmp_path, layout):
    time_ranges = [(0, 60), (1, 1), (30, 10_000), (59, 61), (70, 65), (200, 200.001)]
    bars = made_up.bars("A", [100] * len(time_ranges))
    for bar, (start, end) in zip(bars, time_ranges):
        bar.update(open_time=at(start), close_time=at(end))
    made_up.write_source_rows(tmp_path, CANDLE_FEED, bars)
    data_dir = write_ticks(
        tmp_path,
        *(
            (n, n / 2, price, 1)
            for n, price in enumerate(made_up.random_walk(500, seed=1))
        ),
    )
    expected = run_sql(load_statement("resampled_vs_exchange"), data_dir)
    assert expected.num_rows == 5
    assert_same_rows(plans.resampled_vs_exchange(spark, data_dir), expected)


@pytest.fixture(scope="module")
def ladders(tmp_path_factory):
    """Write chart responses with per-symbol candle counts for the five lookback attempts. None is a failed request."""
    candle_counts = {
        "first enough": (192, 168, 720, 2160, 180),
        "skips failure": (192, 168, None, 2160, 180),
        "largest": (192, 168, None, None, 180),
        "tie": (12, 40, 170, 170, 30),
        "short": (10, 20, 49, 49, 3),
        "empty": (None, 0, None, None, None),
        "all failed": (None,) * 5,
        "mistyped": (192, 168, 720, 2160, 180),
        "stale": (192, 168, 720, 2160, 180),
    }
    lookbacks = [(2, 15), (7, 60), (30, 60), (90, 60), (180, 1440)]
    rows = []
    for symbol, sizes in candle_counts.items():
        for (days, step), size in zip(lookbacks, sizes):
            status = 500 if size is None else 200
            rows.append(
                made_up.make_payload(
                    len(rows), symbol, days, [1] * (size or 0), step, http_status=status
                )
            )
    rows.append(made_up.make_payload(-1, "stale", 365, [1] * 500, run_at=at(60)))
    data_dir = tmp_path_factory.mktemp("ladders")
    made_up.write_source_rows(
        data_dir,
        WATCHLIST,
        [
            ("mistyped", None, "1.5h"),
            ("tie", None, "15m", 1),
            ("largest", None, None, 100),
        ],
    )
    return made_up.write_source_rows(data_dir, CHART_PAYLOADS, rows)


def test_history_choice_selects_first_sufficient_attempt_or_falls_back_to_largest(
    spark, ladders
):
    choices_df = plans.history_choice(spark, ladders).select(
        "symbol", "status", "attempt", "n_kept", "interval_minutes"
    )
    assert {row[0]: row[1:] for row in records(choices_df)} == {
        "first enough": ("ok", 3, 720, 60),
        "skips failure": ("ok", 4, 2160, 60),
        "largest": ("ok", 1, 100, 15),
        "tie": ("ok", 3, 1, 15),
        "short": ("too_short", 3, None, None),
        "empty": ("too_short", 2, None, None),
        "all failed": ("no_data", None, None, None),
        "mistyped": ("bad_interval", None, None, None),
        "stale": ("no_data", None, None, None),
    }


def test_strict_export_writes_rejected_symbols_and_raises(spark, ladders, tmp_path):
    with pytest.raises(RejectedSymbolsError):
        jobs.candle_export(spark, ladders, str(tmp_path), strict=True)
    rejected = to_sorted_pandas(spark.read.parquet(f"{tmp_path}/rejected/*"))
    assert set(rejected.symbol) == {"short", "empty", "all failed", "mistyped", "stale"}
    assert not (tmp_path / "candles").exists()
