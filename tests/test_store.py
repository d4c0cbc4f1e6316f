"""Tests for stored tables and incremental merges, including recovery from partial failures."""

from functools import partial
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.made_up import at
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    to_sorted_pandas,
    records,
    count_input_rows,
    run_sql,
    stop_before_writing,
)
from wickline import jobs
from wickline.jobs.exports import candle_files, feature_files
from wickline.operators.bars import compute_lookback_spans
from wickline.plain_sql import load_statement
from wickline.runtime import BROADCAST_BYTES
from wickline.sources.records import valid_records
from wickline.sources.tables import (
    CANDLE_SCHEMA,
    CANDLE_FEED,
    CHART_PAYLOADS,
    PREDICTION_RECORDS,
    PRICE_TICKS,
    WATCHLIST,
)
from wickline.stores.bars import BarStore, FeatureStore
from wickline.stores.candles import CandleStore
from wickline.stores.counting import open_validated_bar_store, open_fetched_tick_store
from wickline.stores.export import publish
from wickline.stores.scores import ScoreStore
from wickline.stores.table import DELETED_COL, Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "table"),
        {"name": "string", "value": "int"},
        ["name"],
        compact_after=3,
    )


def values(spark, rows_sql):
    return spark.sql(
        f"SELECT *, value IS NULL AS {DELETED_COL} FROM VALUES {rows_sql} AS rows(name, value)"
    )


def test_add_applies_upserts_and_deletes_once_per_label(spark, table):
    assert records(table.read()) == []
    table.add(values(spark, "('a', 1), ('b', 2), ('c', 3)"), "first")
    table.add(values(spark, "('a', 10), ('b', NULL)"), "second")
    assert records(table.add(values(spark, "('z', 0)"), "first"), "name") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]
    assert records(table.read(), "name") == [("a", 10), ("c", 3)]
    assert records(
        table.lookup(spark.sql("VALUES ('a'), ('a'), ('b') AS wanted(name)"))
    ) == [("a", 10)]


def test_compaction_preserves_rows_and_obsolete_files(spark, table):
    for rows_sql in (
        "('a', 1), ('b', 2)",
        "('b', NULL), ('c', 3)",
        "('a', 4)",
        "('d', 5)",
    ):
        table.add(values(spark, rows_sql))
    assert records(table.read(), "name") == [("a", 4), ("c", 3), ("d", 5)]
    assert (len(table.live_folders()), len(table.obsolete_folders())) == (2, 3)
    assert all(
        Path(directory, "_SUCCESS").exists() for directory in table.obsolete_folders()
    )


def test_compaction_sorts_append_only_table_by_time(spark, tmp_path):
    log_table = Table(
        spark,
        str(tmp_path),
        {"minute": "int", "part": "int"},
        sort_by=["minute"],
        compact_after=2,
    )
    for part in range(3):
        log_table.add(
            spark.range(50).selectExpr("(id * 7) % 50 AS minute", f"{part} AS part")
        )
    compacted_dir, _ = log_table.live_folders()
    files = sorted(Path(compacted_dir).glob("*.parquet"))
    minutes = [
        minute for file in files for minute in pq.read_table(file)["minute"].to_pylist()
    ]
    assert minutes == sorted([*range(50)] * 2)
    assert log_table.read().distinct().count() == 150


def test_read_ignores_incomplete_commit(spark, table):
    table.replace(values(spark, "('a', 1)"))
    incomplete_dir = Path(table.path, "00000002-full")
    incomplete_dir.mkdir()
    # Simulate a truncated file left by an interrupted write.
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert records(table.read()) == [("a", 1)]
    table.replace(values(spark, "('b', 2)"))
    assert records(table.read()) == [("b", 2)]
    assert str(incomplete_dir) in table.obsolete_folders()


def test_timestamp_columns_have_statistics_for_data_skipping(spark, tmp_path):
    table = Table(spark, str(tmp_path), {"ts": "timestamp"})
    table.add(spark.createDataFrame([(at(5),), (at(9),)], "ts timestamp").coalesce(1))
    statistics = (
        pq.read_metadata(next(tmp_path.glob("*/*.parquet")))
        .row_group(0)
        .column(0)
        .statistics
    )
    assert (statistics.min, statistics.max) == (at(5), at(9))


def test_rerun_skips_merged_batches_unless_source_has_new_rows(spark, tmp_path):
    def run_merge():
        candles = jobs.candle_store_merge(
            spark, str(tmp_path), str(tmp_path / "out"), cuts=[at(30)]
        )
        return records(
            candles.select("close", "n_ticks", "first_delivery", "last_delivery")
        )

    made_up.write_source_rows(tmp_path, PRICE_TICKS, [(1, "A", at(1), 10, 1, at(1))])
    assert run_merge() == run_merge() == [(10, 1, 1, 1)]
    assert len(CandleStore(spark, str(tmp_path / "out")).candles.commits()) == 2
    made_up.write_source_rows(tmp_path, PRICE_TICKS, [(2, "A", at(2), 11, 1, at(30))])
    assert run_merge() == [(11, 2, 1, 2)]


def test_merging_one_new_tick_writes_one_tick_and_one_candle(spark, tmp_path):
    data_dir = made_up.write_source_rows(
        tmp_path,
        PRICE_TICKS,
        [(n, "A", at(20 * n), 10, 1, at(20 * n)) for n in range(30)],
    )
    store = CandleStore(spark, str(tmp_path / "out"))
    jobs.candle_store_merge(spark, data_dir, str(tmp_path / "out"), cuts=[at(300)])
    made_up.write_source_rows(tmp_path, PRICE_TICKS, [(30, "A", at(5), 11, 1, at(900))])
    jobs.candle_store_merge(spark, data_dir, str(tmp_path / "out"), cuts=[at(300)])
    for table in (store.ticks, store.candles):
        assert [table.changes(commit).count() for commit in table.commits()[2:]] == [1]


def test_publish_replaces_export_on_success_and_archives_previous_version(
    spark, tmp_path
):
    path = str(tmp_path / "numbers")
    publish(spark.range(9), path, "csv")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish(spark.range(2).selectExpr("1 div id AS id"), path, "csv")
    assert spark.read.csv(path, header=True).count() == 9
    publish(spark.range(20, 22), path, "csv")
    assert records(spark.read.csv(path, header=True), "id") == [("20",), ("21",)]
    (archived_marker,) = tmp_path.glob("_unpublished/*/_SUCCESS")
    assert spark.read.csv(str(archived_marker.parent), header=True).count() == 9


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def count_scanned_rows(df):
    """Execute `df` and return the number of rows output by its Parquet scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_long_daily_lookback_does_not_scan_old_minute_bars(spark, tmp_path):
    def make_bars(symbol, interval_minutes, n_bars):
        open_ms = f"{made_up.START_MS} - id * {interval_minutes * 60_000}"
        close_ms = f"{open_ms} + {interval_minutes * 60_000 - 1}"
        time_exprs = (
            f"timestamp_millis({open_ms}) AS open_time",
            f"timestamp_millis({close_ms}) AS close_time",
        )
        value_exprs = (
            f"1D AS {name}" for name in CANDLE_SCHEMA if not name.endswith("_time")
        )
        return spark.range(n_bars).selectExpr(
            f"'{symbol}' AS symbol", "id AS candle_id", *time_exprs, *value_exprs
        )

    def measure_scan(n_minute_bars):
        store = BarStore(spark, str(tmp_path / str(n_minute_bars)))
        symbols = store.merge(
            make_bars("daily", 1440, 1200).union(make_bars("minute", 1, n_minute_bars)),
            "history",
        ).select("symbol")
        return count_scanned_rows(
            store.scan(
                compute_lookback_spans(
                    store.daily_counts(
                        symbols.distinct().selectExpr("*", "1026 AS wanted")
                    )
                )
            )
        )

    assert 2 * 1026 <= measure_scan(400_000) < 1.5 * measure_scan(40_000) < 60_000


def test_add_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError):
        table.add(values(spark, "('a', 1)"), "../elsewhere")


def test_bar_versions_are_counted_once_across_overlapping_batches_and_crash(
    spark, tmp_path
):
    bars = made_up.bars("A", [100, 101, 102])
    feed = [
        *bars,
        bars[0] | {"candle_id": 7, "close": None},
        bars[1] | {"candle_id": 8, "high": 0.5},
    ]
    store = open_validated_bar_store(spark, str(tmp_path / "store"))

    def merge(rows):
        store.merge(spark.createDataFrame(made_up.make_arrow_table(CANDLE_FEED, rows)))

    merge([feed[3], feed[3]])
    with stop_before_writing("bars"), pytest.raises(SimulatedCrash):
        merge(feed[1:])
    assert store.table.read().count() == 1
    merge(feed[:3])
    merge(feed[1:])
    expected = run_sql(
        load_statement("candle_feed_upsert"),
        made_up.write_source_rows(tmp_path, CANDLE_FEED, feed),
    )
    assert expected["n_versions"].to_pylist().count(2) == 2
    assert_same_rows(store.table.read(), expected)


def test_tick_store_keeps_latest_fetch_regardless_of_merge_order(spark, tmp_path):
    older = made_up.make_payload(9, "A", 2, [1, 2, 3])
    newer = made_up.make_payload(1, "A", 2, [1, 5], run_at=at(60))
    store = open_fetched_tick_store(spark, str(tmp_path))
    for batch in ([newer], [older, newer]):
        store.merge(
            spark.createDataFrame(made_up.make_arrow_table(CHART_PAYLOADS, batch))
        )
    ticks = store.table.read().select("ts", "price", "payload_id", "n_payloads")
    assert records(ticks, "ts") == [
        (at(0), 1, 1, 2),
        (at(60), 5, 1, 2),
        (at(120), 3, 9, 1),
    ]
    assert records(store.ledger.read(), "payload_id") == [(1,), (9,)]


def test_late_tick_recomputes_only_affected_candle(spark, tmp_path):
    initial_ticks = [
        (5, "A", at(1), 10, 1, at(1)),
        (6, "A", at(2), 11, 1, at(2)),
        (7, "A", at(61), 12, 1, at(61)),
    ]
    late_ticks = spark.createDataFrame(
        made_up.make_arrow_table(PRICE_TICKS, [(4, "A", at(1), 9, 3, at(999))])
    )
    store = CandleStore(spark, str(tmp_path))
    store.merge(
        spark.createDataFrame(made_up.make_arrow_table(PRICE_TICKS, initial_ticks)),
        "first",
    )
    with stop_before_writing("candles"), pytest.raises(SimulatedCrash):
        store.merge(late_ticks, "late")
    store.merge(late_ticks, "late")
    assert store.candles.changes(store.candles.commits()[-1]).count() == 1
    candles = store.candles.read().select("open_time", "open", "close", "volume")
    assert records(candles, "open_time") == [(at(0), 9, 11, 4), (at(60), 12, 12, 1)]


def test_candle_is_deleted_when_its_only_price_is_replaced_by_null(spark, tmp_path):
    store = CandleStore(spark, str(tmp_path))
    for label, tick in (
        ("first", (5, "A", at(1), 10, 1, at(1))),
        ("late", (4, "A", at(1), None, 1, at(999))),
    ):
        store.merge(
            spark.createDataFrame(made_up.make_arrow_table(PRICE_TICKS, [tick])), label
        )
    assert store.candles.read().count() == 0


def test_merge_scans_stored_ticks_once_without_rereading_its_writes(spark, tmp_path):
    store = CandleStore(spark, str(tmp_path / "out"))

    def count_merge_input_rows(label, tick_ids):
        data_dir = made_up.write_source_rows(
            tmp_path / label,
            PRICE_TICKS,
            [(n, "A", at(n / 10), 10, 1, at(n)) for n in tick_ids],
        )
        return count_input_rows(
            spark, lambda: store.merge(PRICE_TICKS.read(spark, data_dir), label)
        )

    assert count_merge_input_rows("first", range(100)) == 100
    assert count_merge_input_rows("second", range(100, 130)) == 100 + 2 * 30
    assert records(store.candles.read().select("n_ticks")) == [(130,)]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, -1])
def test_merge_handles_malformed_and_duplicate_ticks_across_batches(
    spark, tmp_path, limit, broadcast_bytes
):
    limit(BROADCAST_BYTES, broadcast_bytes)
    store = CandleStore(spark, str(tmp_path))

    def merge(label, ticks):
        store.merge(
            spark.createDataFrame(made_up.make_arrow_table(PRICE_TICKS, ticks)), label
        )
        return records(
            store.candles.read().select("symbol", "open", "close", "volume", "n_ticks"),
            "symbol",
        )

    # Synthetic malformed ticks: a null symbol, timestamp or ID, and non-finite values.
    malformed_ticks = [
        (1, None, at(1), 1, 1),
        (2, "A", None, 1, 1),
        (None, "A", at(3), 1, 1),
        (3, "A", at(4), nan, inf),
    ]
    first_batch = [
        (5, "A", at(1), 10, 1),
        (5, "A", at(1), 10, 1),
        (6, "A", at(2), 11, 2),
        (7, "", at(1), 4, None),
        *malformed_ticks,
    ]
    assert merge("empty", []) == []
    assert (
        merge("first", first_batch)
        == merge("again", first_batch)
        == [("", 4, 4, 0, 1), ("A", 10, 11, 3, 4)]
    )
    same_id = (5, "A", at(1), 99, 99)
    higher_id = (8, "A", at(2), 99, 99)
    null_id = (None, "", at(1), 99, 99)
    later_batch = [
        same_id,
        higher_id,
        null_id,
        (9, "A", at(3), 12, 4),
        (5, "A", at(5), None, 8),
    ]
    assert (
        merge("later", later_batch)
        == merge("nothing", [])
        == [("", 4, 4, 0, 1), ("A", 10, 12, 15, 5)]
    )


def test_feature_store_writes_only_rows_changed_by_batch(spark, tmp_path):
    busy_bars = made_up.bars("busy", made_up.random_walk(80, 1))
    quiet_bars = made_up.bars("quiet", made_up.random_walk(60, 2), 100)
    revised_bar = busy_bars[70] | {"candle_id": 200, "volume": 0}
    batches = {
        "first": busy_bars[:75] + quiet_bars,
        "second": [*busy_bars[75:], revised_bar, quiet_bars[3]],
    }
    store = FeatureStore(spark, str(tmp_path / "store"))
    for label, rows in batches.items():
        store.merge(
            spark.createDataFrame(made_up.make_arrow_table(CANDLE_FEED, rows)), label
        )
        made_up.write_source_rows(tmp_path, CANDLE_FEED, rows)
    changes = to_sorted_pandas(store.features.changes(store.features.commits()[-1]))
    assert (set(changes.symbol), changes.open_time.min()) == ({"busy"}, at(70 * 60))
    result = store.with_row_state("second")
    expected = run_sql(load_statement("feature_table"), str(tmp_path)).drop_columns(
        "row_index"
    )
    assert_same_rows(result.drop("row_state"), expected)
    assert to_sorted_pandas(result).row_state.value_counts().to_dict() == {
        "kept": 34,
        "new": 5,
        "relabelled": 1,
    }


def test_feature_store_recomputes_only_recent_days_of_long_series(spark, tmp_path):
    bars = made_up.bars("A", made_up.random_walk(4000, seed=3))
    retractions = [
        bar | {"candle_id": bar["candle_id"] + 5000, "open": None}
        for bar in bars[3576:3600]
    ]
    store = FeatureStore(spark, str(tmp_path / "store"))
    for label, rows in {
        "first": bars[:3600],
        "second": retractions,
        "third": bars[3600:],
    }.items():
        store.merge(
            spark.createDataFrame(made_up.make_arrow_table(CANDLE_FEED, rows)), label
        )
        made_up.write_source_rows(tmp_path, CANDLE_FEED, rows)
    assert to_sorted_pandas(
        store.features.changes(store.features.commits()[-1])
    ).open_time.min() >= at(3552 * 60)
    expected = run_sql(load_statement("feature_table"), str(tmp_path)).drop_columns(
        "row_index"
    )
    assert_same_rows(store.with_row_state("third").drop("row_state"), expected)


def test_score_store_recomputes_only_affected_report_days(spark, tmp_path):
    bars = made_up.bars("A", made_up.random_walk(240, seed=4))
    predictions = [
        made_up.make_record(
            hour,
            "A",
            60 * hour + 5,
            prediction="up",
            latest_candle_time=at(60 * hour).isoformat(),
        )
        for hour in range(240)
    ]
    store = ScoreStore(spark, str(tmp_path / "store"))

    def merge_and_get_updated_days(label, prediction_rows, feed):
        made_up.write_source_rows(tmp_path, PREDICTION_RECORDS, prediction_rows)
        made_up.write_source_rows(tmp_path, CANDLE_FEED, feed)
        new_records = valid_records(
            spark.createDataFrame(
                made_up.make_arrow_table(PREDICTION_RECORDS, prediction_rows)
            )
        )
        store.merge(
            new_records,
            spark.createDataFrame(made_up.make_arrow_table(CANDLE_FEED, feed)),
            label,
        )
        assert_same_rows(
            store.scores.read(),
            run_sql(load_statement("stream_accuracy_scoreboard"), str(tmp_path)),
        )
        changes = to_sorted_pandas(
            store.tallies.changes(store.tallies.commits()[-1]), "day"
        )
        return (changes.day - made_up.START).dt.days.tolist()

    assert merge_and_get_updated_days("first", predictions, bars[:168]) == list(
        range(10)
    )
    retraction = made_up.make_record(999, "A", 60 * 30 + 5, prediction="none")
    assert merge_and_get_updated_days("after-a-gap", [retraction], bars[220:]) == [
        1,
        6,
        7,
        8,
        9,
    ]


def test_handoff_round_trips_special_symbols_through_csv_and_resumes_between_stages(
    spark, tmp_path
):
    symbols = [
        "A/B",
        " padded ",
        'say "x",y',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#1",
        "灯é",
        "",
        "null",
    ]
    prices = made_up.random_walk(55, seed=1) / 3e7
    made_up.write_source_rows(tmp_path, WATCHLIST)
    data_dir = made_up.write_source_rows(
        tmp_path,
        CHART_PAYLOADS,
        [made_up.make_payload(n, s, 7, prices) for n, s in enumerate(symbols)],
    )
    output_dir = str(tmp_path / "out")
    with stop_before_writing("features"), pytest.raises(SimulatedCrash):
        jobs.candle_feature_handoff(spark, data_dir, output_dir)

    summary = to_sorted_pandas(
        jobs.candle_feature_handoff(
            spark, str(tmp_path / "no longer needed"), output_dir
        )
    )
    assert sorted(summary.symbol) == sorted(symbols)
    assert set(zip(summary.n_candles, summary.n_feature_rows)) == {(55, 6)}
    candles = candle_files(spark, output_dir)
    first_version = candles.version()
    assert (
        to_sorted_pandas(
            candles.read().where("symbol = 'A/B'"), "open_time"
        ).close.tolist()
        == prices.tolist()
    )
    for file in Path(candles.path).glob("*.csv"):
        header, *lines = file.read_text().split("\n")
        assert header == ",".join(["symbol", *CANDLE_SCHEMA])
        symbol_lines = [line for line in lines if line.startswith("A/B,")]
        assert symbol_lines == sorted(symbol_lines)

    jobs.candle_feature_handoff(spark, data_dir, output_dir)
    assert (
        first_version != candles.version() == feature_files(spark, output_dir).version()
    )
    assert (
        candles.read().count(),
        feature_files(spark, output_dir).read().count(),
    ) == (550, 60)


def test_handoff_feature_stage_scans_each_export_once(spark, tmp_path):
    made_up.write_source_rows(tmp_path, WATCHLIST)
    data_dir = made_up.write_source_rows(
        tmp_path,
        CHART_PAYLOADS,
        [made_up.make_payload(1, "A", 7, made_up.random_walk(70, seed=1))],
    )
    run_handoff = partial(
        jobs.candle_feature_handoff, spark, data_dir, str(tmp_path / "out")
    )
    assert records(run_handoff(stage="candles")) == [("A", 70, at(0), at(69 * 60))]
    assert (
        count_input_rows(spark, lambda: run_handoff(stage="features").collect())
        == 70 + 21
    )


def test_handoff_summary_matches_exports_with_malformed_payloads(
    spark, tmp_path, layout
):
    prices = made_up.random_walk(55, seed=1)
    valid_payload = made_up.make_payload(1, "A", 7, prices)
    short_payload = made_up.make_payload(2, "short", 7, prices[:9])
    # Synthetic malformed payloads: missing volumes, body or symbol.
    malformed_payloads = [
        valid_payload
        | {
            "payload_id": 3,
            "symbol": "no volume",
            "body": valid_payload["body"].replace("total_volumes", "other"),
        },
        valid_payload | {"payload_id": 4, "symbol": "no body", "body": None},
        valid_payload | {"payload_id": 5, "symbol": None},
    ]
    made_up.write_source_rows(tmp_path, WATCHLIST)
    data_dir = made_up.write_source_rows(tmp_path, CHART_PAYLOADS, [short_payload])
    output_dir = str(tmp_path / "out")
    assert records(jobs.candle_feature_handoff(spark, data_dir, output_dir)) == []
    made_up.write_source_rows(
        tmp_path, CHART_PAYLOADS, [valid_payload, valid_payload, *malformed_payloads]
    )
    summary = records(
        jobs.candle_feature_handoff(spark, data_dir, output_dir), "symbol"
    )
    features = to_sorted_pandas(feature_files(spark, output_dir).read())
    last_open_time = at(54 * 60)
    assert (len(features), features.open_time.max()) == (6, last_open_time)
    assert summary == [
        ("A", 55, at(0), last_open_time, 6, features.target_up.mean(), last_open_time),
        ("no volume", 55, at(0), last_open_time, 0, None, None),
    ]
