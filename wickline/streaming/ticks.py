"""Streaming jobs on the tick feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window

from wickline.functions import clock
from wickline.operators import candles
from wickline.operators.ticks import first_ticks
from wickline.runtime import resolve_output_dir
from wickline.sources.tables import CANDLE_SCHEMA, PRICE_TICKS
from wickline.stores.candles import CandleStore
from wickline.stores.table import Table
from wickline.streaming.feeds import Feed, Live, Sink


def stream_clean_ticks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Live(),
) -> DataFrame:
    """Append the first tick received per symbol and timestamp to `ticks`, and null-timestamp rows to `quarantine`.

    Duplicates can arrive arbitrarily late, so no watermark could bound Spark's built-in deduplication state.
    Instead, each batch is anti-joined against the stored ticks in its time range.
    """
    output_path = resolve_output_dir(spark, output_dir)
    dedup_keys = ["symbol", "ts"]
    ticks_table = Table(
        spark, f"{output_path}/ticks", PRICE_TICKS.schema, sort_by=["ts"]
    )
    quarantine_table = Table(spark, f"{output_path}/quarantine", PRICE_TICKS.schema)

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        quarantine_table.add(batch_df.where("ts IS NULL"), batch_label)
        deduplicated_ticks = first_ticks(
            batch_df,
            rank="struct(received_at, tick_id)",
            received_at="min(received_at)",
        )
        ticks_table.add(
            deduplicated_ticks.join(
                ticks_table.lookup(batch_df.select(*dedup_keys), "ts"),
                dedup_keys,
                "left_anti",
            ),
            batch_label,
        )

    feed.run(
        spark,
        data_dir,
        output_path,
        [PRICE_TICKS],
        lambda stream: [Sink("ticks", stream, merge_batch)],
    )
    return ticks_table.read().select(
        *dedup_keys, "tick_id", "price", "volume", "received_at"
    )


def aggregate_closed_candles(
    accepted_ticks: DataFrame, minutes: int, wait_minutes: int
) -> DataFrame:
    """Aggregate ticks into candles, emitting each once the latest tick is `wait_minutes` past its window end.

    The first aggregation deduplicates ticks, keeping the lowest ID, and the second resamples them into candles.
    Both group by the same window, so the watermark evicts their state together.
    """
    candles.require_day_divisors([minutes])
    watermarked_ticks = accepted_ticks.withColumn(
        "event_time", col("ts")
    ).withWatermark("event_time", f"{wait_minutes} minutes")
    windowed_ticks = watermarked_ticks.withColumn(
        "bucket", window("event_time", f"{minutes} minutes")
    ).drop("event_time")
    group_keys = ["symbol", "bucket"]
    return candles.resample(
        first_ticks(windowed_ticks, group_keys), minutes, group_keys
    )


def stream_closed_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Live(),
    minutes: int = 15,
    wait_minutes: int = 120,
) -> DataFrame:
    """Append each candle (15 minutes by default) to `candles` once no more ticks can be accepted for it.

    A tick is accepted if it arrived between 0 and `wait_minutes` after its event time; rejected ticks go to
    `set_aside`. This check depends only on the row, so the watermark never silently drops a tick and results
    are independent of batch boundaries.
    """
    output_path = resolve_output_dir(spark, output_dir)
    candle_fields = {
        name: CANDLE_SCHEMA[name]
        for name in ("open_time", *candles.OHLCV, "close_time")
    }
    candles_table = Table(
        spark,
        f"{output_path}/candles",
        {"symbol": "string", **candle_fields, "n_ticks": "bigint"},
    )
    rejected_table = Table(spark, f"{output_path}/set_aside", PRICE_TICKS.schema)
    is_on_time = f"{clock.micros_between('ts', 'received_at')} BETWEEN 0 AND {wait_minutes * clock.MINUTE}"

    def build_sinks(stream: DataFrame) -> list[Sink]:
        closed_candles = aggregate_closed_candles(
            stream.where(is_on_time), minutes, wait_minutes
        )
        rejected_ticks = stream.where(f"({is_on_time}) IS NOT TRUE")
        return [
            Sink("candles", closed_candles, candles_table.add, has_state=True),
            Sink("set_aside", rejected_ticks, rejected_table.add),
        ]

    feed.run(spark, data_dir, output_path, [PRICE_TICKS], build_sinks)
    return candles_table.read()


def stream_live_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Live(),
    minutes: int = 60,
) -> DataFrame:
    """Maintain `candles` (hourly by default), including the in-progress bar. Late ticks update them with no cutoff."""
    output_path = resolve_output_dir(spark, output_dir)
    candle_store = CandleStore(spark, output_path, minutes)
    feed.run(
        spark,
        data_dir,
        output_path,
        [PRICE_TICKS],
        lambda stream: [Sink("candles", stream, candle_store.merge)],
    )
    return candle_store.candles.read().drop("first_received_at", "last_received_at")
