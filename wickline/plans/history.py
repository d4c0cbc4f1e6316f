"""History coverage and look-back selection per symbol."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import bars, ladder
from wickline.sources.settings import read_settings
from wickline.sources.tables import PRICE_TICKS


def series_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's validated settings, with its requested interval in minutes."""
    return read_settings(spark, data_dir)


def ladder_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the candle count for each look-back tier in a symbol's latest run, including failed attempts."""
    attempts_df = ladder.evaluate_tiers(ladder.read_latest_runs(spark, data_dir))
    return attempts_df.selectExpr(
        "symbol",
        "attempt",
        "run_at",
        "lookback_days",
        "candle_minutes",
        "payload_id",
        "n_candles",
    )


def history_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's selected look-back, bar interval and resulting time span, or its rejection reason."""
    attempts_df = ladder.evaluate_tiers(ladder.read_latest_runs(spark, data_dir))
    return ladder.choose_history(attempts_df).drop("run_at")


def candle_counts_approx(
    spark: SparkSession, data_dir: str, *, as_of: datetime
) -> DataFrame:
    """Estimate the candle count per symbol and look-back without resampling."""
    return ladder.count_candles(PRICE_TICKS.read(spark, data_dir), as_of)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exchange series' length, time span and detected interval, and whether it is long enough to model."""
    return bars.summarise_coverage(bars.read_bars(spark, data_dir, []))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series. Indicators treat the bars on either side of a gap as consecutive."""
    return bars.find_gaps(
        bars.read_bars(spark, data_dir, ["open", "close", "close_time"])
    )
