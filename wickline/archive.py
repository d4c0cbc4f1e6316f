"""Reproducible runs over the static archive for the first half of 2025.

The underlying jobs assume no fixed date and read from live directories. To make results deterministic, these
wrappers pin the as-of time to the archive's final midnight and replay streaming input in arrival order.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wickline import jobs, plans, streaming
from wickline.runtime import resolve_output_dir
from wickline.streaming import Replay

CLOSED_AT = datetime(2025, 7, 1, tzinfo=UTC)
LAST_DAY = CLOSED_AT - timedelta(days=1)


def tick_adaptive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candle history for each symbol as of the archive cutoff."""
    return jobs.tick_adaptive_history(spark, data_dir, as_of=CLOSED_AT)


def candle_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the candle count for each lookback window as of the archive cutoff."""
    return plans.candle_counts_approx(spark, data_dir, as_of=CLOSED_AT)


def refresh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly refresh outages up to the archive cutoff."""
    return plans.refresh_gaps(spark, data_dir, as_of=CLOSED_AT)


def candle_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly candles by merging three batches: historical, final-day and late-arriving ticks."""
    return jobs.candle_store_merge(spark, data_dir, cuts=[LAST_DAY, CLOSED_AT])


def feature_store_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from historical data, then merge in data from the final day onward."""
    return jobs.feature_store_update(spark, data_dir, cuts=[LAST_DAY])


def stream_model_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models on historical data, then score data from the final day onward."""
    output_dir = resolve_output_dir(spark, None)
    jobs.train_serving_models(spark, data_dir, output_dir, as_of=LAST_DAY)
    return streaming.stream_model_serving(
        spark, data_dir, output_dir, feed=Replay(), since=LAST_DAY
    )


def hourly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's published prediction after replaying all hourly runs."""
    return streaming.hourly_report_refresh(spark, data_dir, feed=Replay())


def stream_clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks, keeping the first arrival of each."""
    return streaming.stream_clean_ticks(spark, data_dir, feed=Replay())


def stream_closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute candles closed as of the last tick."""
    return streaming.stream_closed_candles(spark, data_dir, feed=Replay())


def stream_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly candles with all late-arriving ticks applied."""
    return streaming.stream_live_candles(spark, data_dir, feed=Replay())


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's indicators as of its latest bar."""
    return streaming.stream_indicators(spark, data_dir, feed=Replay())


def stream_prediction_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's prediction as of its latest bar."""
    return streaming.stream_prediction_refresh(spark, data_dir, feed=Replay())


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each asset."""
    return streaming.stream_latest_quotes(spark, data_dir, feed=Replay())


def stream_prediction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts triggered by published prediction records."""
    return streaming.stream_prediction_alerts(spark, data_dir, feed=Replay())


def stream_accuracy_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final prediction accuracy for each symbol."""
    return streaming.stream_accuracy_scoreboard(spark, data_dir, feed=Replay())
