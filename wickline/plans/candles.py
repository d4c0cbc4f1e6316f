"""Queries that build candles from the tick feed and from exchange bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import bars, candles
from wickline.operators.ticks import build_tick_series
from wickline.sources.settings import read_settings
from wickline.sources.tables import CANDLE_SCHEMA, CANDLE_FEED, PRICE_TICKS

_CANDLE_OUTPUT_COLUMNS = (*candles.OHLCV, "close_time", "n_ticks")


def candles_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the full tick feed into 15-minute candles with the ten-column candle schema."""
    return candles.resample_ticks(
        build_tick_series(PRICE_TICKS.read(spark, data_dir)), 15
    ).rows("symbol", *CANDLE_SCHEMA)


def candles_requested_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's ticks to its configured candle interval, even one that doesn't divide a day evenly."""
    ticks = build_tick_series(PRICE_TICKS.read(spark, data_dir))
    resampled = candles.resample_to_requested_interval(
        ticks, read_settings(spark, data_dir)
    )
    return resampled.rows(
        "symbol", "open_time", "candle_minutes", *_CANDLE_OUTPUT_COLUMNS
    )


def candles_multi_timeframe(
    spark: SparkSession, data_dir: str, *, widths: Sequence[int] = (60, 240, 1440)
) -> DataFrame:
    """Resample the tick feed to several timeframes in one pass (hourly, four-hour and daily by default)."""
    resampled = candles.resample_to_timeframes(
        build_tick_series(PRICE_TICKS.read(spark, data_dir)), widths
    )
    return resampled.rows(
        "symbol", "candle_minutes", "open_time", *_CANDLE_OUTPUT_COLUMNS
    )


def candle_rollup(
    spark: SparkSession, data_dir: str, *, widths: Sequence[int] = (240, 1440)
) -> DataFrame:
    """Roll up exchange bars into candles with actual trade counts and taker volumes (four-hour and daily by default)."""
    return bars.read_bars(spark, data_dir).transform(bars.roll_up, widths).rows()


def resampled_vs_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error between candles resampled from ticks and the exchange's own bars."""
    return candles.compute_resampling_errors(
        CANDLE_FEED.read(spark, data_dir), PRICE_TICKS.read(spark, data_dir)
    )
