"""Jobs that load raw data into typed tables and quarantine invalid records.

When validation requires parsing, valid and invalid rows go into one table partitioned by `quarantined`, so the
input is parsed once and both partitions are published together. With `loose_files`, a job reads the CSV or JSON
files in `data_dir` instead of a landing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.columns import extend, quote_identifiers
from wickline.operators.ticks import build_tick_series
from wickline.runtime import resolve_output_dir
from wickline.sources import files
from wickline.sources.candle_lines import parse_lines
from wickline.sources.payloads import parse_payloads, tick_array_sql, explode_ticks
from wickline.sources.records import RECORD_SCHEMA, parse_records
from wickline.sources.tables import (
    CANDLE_SCHEMA,
    CANDLE_LINES,
    CHART_PAYLOADS,
    PREDICTION_RECORDS,
    PRICE_TICKS,
)
from wickline.stores.export import publish


def payload_ticks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Parse every price history response into ticks, with prices matched to volumes.

    Writes `payload_ticks`; an invalid response is quarantined with its status and body.
    """
    read = files.chart_payload_files if loose_files else CHART_PAYLOADS.read_spread
    parsed = parse_payloads(read(spark, data_dir))
    flagged = extend(
        parsed, quarantined="prices IS NULL", body="IF(prices IS NULL, body, NULL)"
    )
    source_cols = ("payload_id", "symbol", "lookback_days")
    rows = explode_ticks(
        flagged,
        *source_cols,
        "quarantined",
        "status",
        "body",
        ticks=tick_array_sql(keep_unusable=True),
    )
    stored = publish(
        rows,
        f"{resolve_output_dir(spark, output_dir)}/payload_ticks",
        partition_by=["quarantined"],
    )
    return stored.where("NOT quarantined").selectExpr(
        *source_cols, "ts", "price", "volume"
    )


def clean_ticks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw feed by symbol and timestamp, keeping the first message, and number the ticks.

    Writes `ticks`. Rows with a null timestamp go to `quarantine`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    feed = PRICE_TICKS.read(spark, data_dir)
    publish(feed.where("ts IS NULL"), f"{output_path}/quarantine")
    ticks = build_tick_series(feed, n_versions="count(DISTINCT tick_id)").numbered(
        "tick_index", "n_ticks"
    )
    columns = ("symbol", "ts", "tick_id", "price", "volume", "n_versions", "tick_index")
    return publish(ticks.rows(*columns), f"{output_path}/ticks")


def candle_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Parse candle CSV lines into typed columns and assign each line a status.

    Writes `candle_lines` partitioned by status: `ok` holds the typed rows, and `bad` holds quarantined
    lines with their original text.
    """
    read = files.candle_csv_files if loose_files else CANDLE_LINES.read_spread
    parsed = extend(
        parse_lines(read(spark, data_dir)), line="IF(status = 'bad', line, NULL)"
    )
    stored = publish(
        parsed,
        f"{resolve_output_dir(spark, output_dir)}/candle_lines",
        partition_by=["status"],
    )
    return stored.selectExpr("line_id", "symbol", "status", *CANDLE_SCHEMA)


def prediction_record_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: bool = False,
) -> DataFrame:
    """Parse published prediction records into typed columns and flag invalid ones.

    Writes `records`; an invalid record is quarantined with its original text.
    """
    read = (
        files.prediction_record_files if loose_files else PREDICTION_RECORDS.read_spread
    )
    parsed = parse_records(read(spark, data_dir))
    flagged = extend(
        parsed, quarantined="NOT is_valid", body="IF(is_valid, NULL, body)"
    )
    stored = publish(
        flagged,
        f"{resolve_output_dir(spark, output_dir)}/records",
        partition_by=["quarantined"],
    )
    return stored.selectExpr(
        "record_id", "published_at", "is_valid", *quote_identifiers(RECORD_SCHEMA)
    )
