"""Boundary tests with hand-computed results, using synthetic rows on either side of each rule's threshold."""

from datetime import date, timedelta

import numpy as np
import pytest
from pytest import approx

from tests import made_up
from tests.made_up import at
from tests.support import to_sorted_pandas, records
from wickline import jobs, plans
from wickline.sources.tables import (
    CANDLE_FEED,
    PREDICTION_RECORDS,
    PRICE_TICKS,
    SPOT_QUOTES,
    WATCHLIST,
)

MS = timedelta(milliseconds=1)
DAY = 1440


def ticks(data_dir, *points):
    """Write `(symbol, time, price)` tuples as ticks with volume 1 and no ingestion delay."""
    return made_up.write_source_rows(
        data_dir,
        PRICE_TICKS,
        [(n, s, time, price, 1, time) for n, (s, time, price) in enumerate(points)],
    )


def make_prediction(record_id, symbol, generated, bar_index, prediction, **fields):
    """Build a prediction record that references the hourly bar at `bar_index`."""
    bar_time = at(60 * bar_index).isoformat()
    return made_up.make_record(
        record_id,
        symbol,
        generated,
        prediction=prediction,
        latest_candle_time=bar_time,
        **fields,
    )


def test_tick_is_assigned_to_first_matching_category(spark, tmp_path):
    feed = [(1, "A", at(0), 1, 1, at(15))] * 2 + [
        (2, "A", at(1), float("nan"), 1, at(16) + MS),
        (3, "A", None, None, 1, at(2)),
        (4, "A", at(0), None, 1, at(DAY)),
        (5, "B", at(9), 1, 1, at(8)),
    ]
    data_dir = made_up.write_source_rows(tmp_path, PRICE_TICKS, feed)
    assert records(
        plans.tick_feed_health(spark, data_dir), "symbol", "received_date"
    ) == [
        ("A", date(2024, 1, 1), 4, 1, 1, 0, 1, 1, 1, 900_001),
        ("A", date(2024, 1, 2), 1, 0, 0, 1, 0, 0, 1, 86_400_000),
        ("B", date(2024, 1, 1), 1, 0, 0, 0, 0, 1, 0, -60_000),
    ]
    jobs.clean_ticks(spark, data_dir, str(tmp_path / "out"))
    assert records(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [feed[3]]


def test_selects_first_lookback_with_enough_candles(spark, tmp_path):
    def make_hourly_ticks(symbol, hours):
        return [(symbol, at(-60 * hour), 1) for hour in hours]

    watchlist = [
        ("enough", None, None, 3, 51),
        ("wanting", None, None, None, 52),
        ("typo", None, "0m"),
    ]
    made_up.write_source_rows(tmp_path, WATCHLIST, watchlist)
    hours_ago = [*range(51), 168, 169]
    data_dir = ticks(
        tmp_path,
        *make_hourly_ticks("enough", hours_ago),
        *make_hourly_ticks("wanting", hours_ago),
        *make_hourly_ticks("typo", hours_ago),
        *make_hourly_ticks("short", range(50)),
    )
    result = to_sorted_pandas(
        jobs.tick_adaptive_history(spark, data_dir, str(tmp_path / "out"), as_of=at(0))
    )
    time_ranges = result.groupby(["symbol", "attempt", "candle_minutes"]).open_time.agg(
        ["count", "min", "max"]
    )
    assert time_ranges.reset_index().to_numpy().tolist() == [
        ["enough", 2, 60, 3, at(-180), at(-60)],
        ["wanting", 3, 60, 52, at(-169 * 60), at(-60)],
    ]
    assert dict(spark.read.parquet(f"{tmp_path}/out/rejected").collect()) == {
        "short": "too_short",
        "typo": "bad_interval",
    }


def test_lookback_includes_start_and_excludes_as_of_time(spark, tmp_path):
    boundary_ticks = [
        ("A", time, 1)
        for time in (
            at(0),
            at(0) - MS,
            at(-15),
            at(-15) - MS,
            at(-2 * DAY),
            at(-2 * DAY) - MS,
        )
    ]
    hourly_ticks = [
        (symbol, at(-60 * hour), 1)
        for symbol, count in (("B", 400), ("C", 399))
        for hour in range(1, count + 1)
    ]
    counts_df = plans.candle_counts_approx(
        spark,
        ticks(tmp_path, *boundary_ticks, ("A", at(-99), None), *hourly_ticks),
        as_of=at(0),
    )
    filtered_df = counts_df.where(
        "symbol = 'A' AND lookback_days < 30 OR symbol > 'A' AND lookback_days = 30"
    )
    assert records(filtered_df, "symbol", "lookback_days") == [
        ("A", 2, 15, 4, 3, False),
        ("A", 7, 60, 5, 3, False),
        ("B", 30, 60, 400, 400, True),
        ("C", 30, 60, 399, 399, False),
    ]


def test_history_length_is_validated_before_trimming(spark, tmp_path):
    made_up.write_source_rows(tmp_path, WATCHLIST, [("trimmed", None, None, 2)])
    closes = {
        "trimmed": range(2, 52),
        "short": range(2, 51),
        "falling": range(99, 40, -1),
    }
    feed = [
        bar
        for n, symbol in enumerate(closes)
        for bar in made_up.bars(symbol, closes[symbol], 100 * n)
    ]
    data_dir = made_up.write_source_rows(tmp_path, CANDLE_FEED, feed)
    trimmed_df = jobs.recent_candles(spark, data_dir, str(tmp_path / "recent")).where(
        "symbol = 'trimmed'"
    )
    assert records(trimmed_df.select("bar_index", "close"), "bar_index") == [
        (0, 50),
        (1, 51),
    ]
    assert dict(spark.read.parquet(f"{tmp_path}/recent/rejected").collect()) == {
        "short": "too_short"
    }
    assert jobs.fallback_tree_direction(
        spark, data_dir, str(tmp_path / "trees")
    ).isEmpty()
    expected_reasons = {
        "short": "too_short",
        "trimmed": "no_feature_rows",
        "falling": "one_label",
    }
    assert (
        dict(spark.read.parquet(f"{tmp_path}/trees/rejected").collect())
        == expected_reasons
    )


def test_coverage_reports_first_interval_and_smallest_modal_interval(spark, tmp_path):
    feed = [
        bar
        for size in (1, 49, 50, 399, 400)
        for bar in made_up.bars(f"{size:03d}", [5] * size, 1000 * size)
    ]
    feed += [made_up.bars("gappy", [5] * 10)[i] for i in (0, 3, 5, 7, 8, 9)]
    result = plans.series_coverage(
        spark, made_up.write_source_rows(tmp_path, CANDLE_FEED, feed)
    )
    assert [row[1:] for row in records(result, "symbol")] == [
        (1, at(0), at(0), 15, None, "too_short"),
        (49, at(0), at(48 * 60), 60, 60, "too_short"),
        (50, at(0), at(49 * 60), 60, 60, "thin"),
        (399, at(0), at(398 * 60), 60, 60, "thin"),
        (400, at(0), at(399 * 60), 60, 60, "enough"),
        (6, at(0), at(9 * 60), 180, 60, "too_short"),
    ]


def test_gap_starts_at_end_of_previous_bar(spark, tmp_path):
    bars = made_up.bars("A", [4, 4, 9, 9, 6.5, 0, 3])
    feed = [
        *bars[:2],
        bars[2] | {"low": None},
        bars[4],
        bars[5],
        bars[6] | {"open_time": at(360) + MS},
    ]
    assert records(
        plans.candle_gaps(
            spark, made_up.write_source_rows(tmp_path, CANDLE_FEED, feed)
        ),
        "open_time",
    ) == [
        ("A", at(60), at(120), at(240), 2, 0.5),
        ("A", at(300), at(360), at(360) + MS, 0, None),
    ]


def test_rollup_includes_only_bars_fully_contained_in_bucket(spark, tmp_path):
    bars = made_up.bars("A", [5, 9, 3, 20, 7])
    feed = [
        bars[0] | {"volume": None},
        *bars[1:3],
        bars[3] | {"close_time": at(240)},
        bars[4],
    ]
    result = plans.candle_rollup(
        spark, made_up.write_source_rows(tmp_path, CANDLE_FEED, feed)
    )
    assert records(result, "candle_minutes", "open_time") == [
        ("A", 240, at(0), 4.5, 10, 2, 3, 23, at(240) - MS, 3, 16.5, 3, 3),
        ("A", 240, at(240), 6.5, 8, 6, 7, 14, at(480) - MS, 1, 7, 1, 1),
        ("A", 1440, at(0), 4.5, 21, 2, 7, 50, at(DAY) - MS, 5, 30, 5, 5),
    ]


def test_bar_is_compared_with_ticks_from_open_to_close_time_inclusive(spark, tmp_path):
    bar = made_up.bars("A", [10])[0] | {"open": 8, "high": 16, "low": 0}
    made_up.write_source_rows(tmp_path, CANDLE_FEED, [bar])
    points = [
        (at(0) - MS, 99),
        (at(0), 4),
        (at(0), 99),
        (at(9), None),
        (at(60) - MS, 20),
        (at(60), 99),
    ]
    errors_df = plans.resampled_vs_exchange(
        spark, ticks(tmp_path, *(("A", *point) for point in points))
    )
    assert records(errors_df) == [("A", at(0), 2, -0.5, 0.25, None, 1)]


@pytest.fixture
def zigzag(tmp_path):
    """Write 55 bars alternating between 100 and 110 (the last with zero volume) and a series too short for features."""
    bars = made_up.bars("A", [100, 110] * 27 + [100])
    return made_up.write_source_rows(
        tmp_path,
        CANDLE_FEED,
        [*bars[:54], bars[54] | {"volume": 0}, *made_up.bars("B", [5] * 49, 99)],
    )


def test_latest_features_skip_bar_with_incomplete_features(spark, zigzag):
    latest_df = plans.latest_features(spark, zigzag).select(
        "symbol", "open_time", "ret_1", "rows_used", "bars_behind"
    )
    assert records(latest_df) == [("A", at(53 * 60), approx(0.1), 5, 1)]
    assert records(plans.label_balance(spark, zigzag), "symbol") == [
        ("A", 55, 49, 1, 5, 2, 0.4, True),
        ("B", 49, 49, 0, 0, 0, None, False),
    ]


def test_constant_feature_has_null_correlation(spark, zigzag):
    result = plans.feature_label_correlation(spark, zigzag).where(
        "feature IN ('ret_1', 'taker_buy_ratio')"
    )
    assert records(result, "feature") == [
        ("A", "ret_1", 5, approx(-1 / 11), approx(0.1), approx(-1)),
        ("A", "taker_buy_ratio", 5, 0.5, 0.5, None),
    ]


def test_momentum_requires_full_windows(spark, tmp_path):
    closes = {
        "14": [2] * 12 + [1, 4],
        "15": [2] * 13 + [1, 4],
        "19": [2] * 19,
        "20": [2] * 19 + [42],
    }
    points = [
        (symbol, at(120 * n + 59), close)
        for symbol in closes
        for n, close in enumerate(closes[symbol])
    ]
    assert records(
        plans.tick_momentum_snapshot(spark, ticks(tmp_path, *points)), "symbol"
    ) == [
        ("14", at(13 * 120), 4, 14, 3, None, 50),
        ("15", at(14 * 120), 4, 15, 3, None, 75),
        ("19", at(18 * 120), 2, 19, 0, None, 50),
        ("20", at(19 * 120), 42, 20, 20, 9.5, 50),
    ]


def test_higher_timeframe_candle_is_available_once_closed(spark, tmp_path):
    data_dir = ticks(
        tmp_path,
        *(
            ("A", at(minute), price)
            for minute, price in [(30, 1), (45, 2), (60, 9), (225, 18)]
        ),
    )
    result = plans.multi_timeframe_features(spark, data_dir)
    assert records(
        result.select(
            "open_time", "ret_1", "open_time_60", "ret_1_60", "open_time_240"
        ),
        "open_time",
    ) == [
        (at(30), None, None, None, None),
        (at(45), 1, at(0), None, None),
        (at(60), 3.5, at(0), None, None),
        (at(225), 1, at(180), 1, at(0)),
    ]


def test_seasonality_counts_ties_as_down_and_excludes_returns_from_zero_closes(
    spark, tmp_path
):
    feed = [
        bar
        for n, closes in enumerate([(4, 6), (4, 4), (0, 1), (7,)])
        for bar in made_up.bars(str(n), closes, 9 * n)
    ]
    result = plans.intraday_seasonality(
        spark, made_up.write_source_rows(tmp_path, CANDLE_FEED, feed)
    )
    assert records(result) == [(60, 0, 0, 3, 3, approx(2 / 3), 0.25)]


def test_prediction_is_evaluated_against_next_bar_unless_superseded(spark, tmp_path):
    made_up.write_source_rows(tmp_path, CANDLE_FEED, made_up.bars("A", [5, 5, 6]))
    predictions = [
        (0, 0, "up"),
        (1, 1, "down"),
        (1, 1, "up"),
        (2, 2, "up"),
        (3, 0, "down"),
        (3, 0, "Down"),
    ]
    data_dir = made_up.write_source_rows(
        tmp_path,
        PREDICTION_RECORDS,
        [make_prediction(n, "A", *args) for n, args in enumerate(predictions)],
    )
    result = plans.prediction_outcomes(spark, data_dir).select(
        "record_id", "bar_close", "next_close", "actual", "is_hit"
    )
    assert records(result, "record_id") == [
        (0, 5, 5, "down", False),
        (2, 5, 6, "up", True),
        (3, None, None, None, None),
    ]


def test_rolling_accuracy_window_spans_seven_calendar_days(spark, tmp_path):
    made_up.write_source_rows(tmp_path, CANDLE_FEED, made_up.bars("A", [5, 6]))
    predictions = [
        (0, 0, "up"),
        (6 * DAY, 0, "down"),
        (7 * DAY, 0, "down"),
        (14 * DAY, 1, "up"),
    ]
    data_dir = made_up.write_source_rows(
        tmp_path,
        PREDICTION_RECORDS,
        [make_prediction(n, "A", *args) for n, args in enumerate(predictions)],
    )
    assert [
        row[2:]
        for row in records(plans.accuracy_over_time(spark, data_dir), "report_date")
    ] == [
        (1, 1, 1, 1, 1, 1),
        (1, 1, 0, 0, 0.5, 0.5),
        (1, 1, 0, 0, 0, approx(1 / 3)),
        (1, 0, 0, None, None, approx(1 / 3)),
    ]


def test_boundary_probability_is_assigned_to_upper_band(spark, tmp_path):
    made_up.write_source_rows(tmp_path, CANDLE_FEED, made_up.bars("A", [5, 6]))
    predictions = [
        make_prediction(n, "A", n, 0, "up", probability_up=p)
        for n, p in enumerate([0.29, 0.3, 0.9, 1, 1.01, None])
    ]
    assert records(
        plans.probability_calibration(
            spark, made_up.write_source_rows(tmp_path, PREDICTION_RECORDS, predictions)
        ),
        "band",
    ) == [
        ("unknown", 2, 1, 0.29, 1, 1, approx(0.5041)),
        ("unknown", 3, 1, 0.3, 1, 1, approx(0.49)),
        ("unknown", 9, 2, 0.95, 1, 1, approx(0.005)),
    ]


def test_four_hits_on_distinct_bars_are_significant_but_three_are_not(spark, tmp_path):
    made_up.write_source_rows(
        tmp_path,
        CANDLE_FEED,
        [
            bar
            for n, s in enumerate("ABC")
            for bar in made_up.bars(s, range(5, 10), 9 * n)
        ],
    )
    cases = {
        "A": ("up", [0, 1, 2, 3]),
        "B": ("up", [0, 1, 2, 2]),
        "C": ("down", [0, 1, 2, 3]),
    }
    predictions = [
        (symbol, n, bar, direction)
        for symbol, (direction, bars) in cases.items()
        for n, bar in enumerate(bars)
    ]
    rows = [
        make_prediction(n, *args, walk_forward_accuracy=0.75 if n else None)
        for n, args in enumerate(predictions)
    ]
    assert records(
        plans.coin_flip_test(
            spark, made_up.write_source_rows(tmp_path, PREDICTION_RECORDS, rows)
        ),
        "symbol",
    ) == [
        ("A", 4, 4, 1, 0.75, 2, "better"),
        ("B", 3, 3, 1, 0.75, approx(np.sqrt(3)), "coin_flip"),
        ("C", 4, 0, 0, 0.75, -2, "worse"),
    ]


def test_refresh_gap_must_exceed_two_hours(spark, tmp_path):
    rows = [
        made_up.make_record(n, "A", minute)
        for n, minute in enumerate([0, 120, 120, 240.5])
    ]
    gaps_df = plans.refresh_gaps(
        spark,
        made_up.write_source_rows(tmp_path, PREDICTION_RECORDS, rows),
        as_of=at(480.5),
    )
    assert records(gaps_df, "gap_start") == [
        ("A", at(120), at(240.5), 120, 1, False),
        ("A", at(240.5), at(480.5), 240, 3, True),
    ]


def test_record_is_effective_from_publication_until_superseded(spark, tmp_path):
    made_up.write_source_rows(tmp_path, WATCHLIST, [("A", "a")])
    fetch_times = [at(10) - MS, at(10), at(20), at(30)]
    made_up.write_source_rows(
        tmp_path,
        SPOT_QUOTES,
        [(n, time, '{"a": {"usd": 3}}') for n, time in enumerate(fetch_times)],
    )
    publications = [(5, 10, 2), (4, 20, 1), (5, 30, 0)]
    rows = [
        made_up.make_record(
            n, "A", generated_minute, published_minute, latest_close_price=close
        )
        for n, (generated_minute, published_minute, close) in enumerate(publications)
    ]
    result = plans.quotes_with_prediction(
        spark, made_up.write_source_rows(tmp_path, PREDICTION_RECORDS, rows)
    )
    assert records(
        result.select("quote_id", "record_id", "age_seconds", "price_move"), "quote_id"
    ) == [
        (0, None, None, None),
        (1, 0, 300, 0.5),
        (2, 0, 900, 0.5),
        (3, 2, 1500, None),
    ]


def test_tick_candles_fill_only_whole_buckets_and_are_replaced_by_late_bars(
    spark, tmp_path, layout
):
    bars = made_up.bars("A", [5, 6, 7, 8])
    unaligned_bar = bars[3] | {"open_time": at(150), "close_time": at(165) - MS}
    made_up.write_source_rows(
        tmp_path, CANDLE_FEED, [bars[0], bars[1] | {"close": None}, unaligned_bar]
    )
    points = [(at(minute), 9) for minute in range(60)] + [
        (at(60), 2),
        (at(60), 9),
        (at(70), None),
        (at(120) - MS, 4),
    ]
    data_dir = ticks(
        tmp_path,
        *(("A", *point) for point in [*points, (at(120), 9), (at(200), 3)]),
        ("B", at(0), 9),
    )

    def run_failover():
        return records(
            jobs.candle_source_failover(spark, data_dir, str(tmp_path / "out")),
            "open_time",
        )

    first, gap_candle, second, trailing_candle = run_failover()
    assert (first[1], first[5], first[-1], second[1], second[-1]) == (
        at(0),
        5,
        "exchange",
        at(150),
        "exchange",
    )
    assert gap_candle == ("A", at(60), 2, 4, 2, 4, 3, at(120) - MS, 0, 1.5, 6, "ticks")
    assert trailing_candle == (
        "A",
        at(195),
        3,
        3,
        3,
        3,
        1,
        at(210) - MS,
        0,
        0.5,
        1.5,
        "ticks",
    )
    made_up.write_source_rows(tmp_path, CANDLE_FEED, [bars[1] | {"candle_id": 9}])
    assert [(row[5], row[-1]) for row in run_failover()] == [
        (5, "exchange"),
        (6, "exchange"),
        (8, "exchange"),
        (3, "ticks"),
    ]
