"""Data quality reports for the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import ticks
from wickline.sources.payloads import audit_payloads, parse_payloads
from wickline.sources.quotes import read_quotes
from wickline.sources.tables import CHART_PAYLOADS, PRICE_TICKS


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure reason or data quality metrics for each price history response."""
    return audit_payloads(parse_payloads(CHART_PAYLOADS.read_spread(spark, data_dir)))


def spot_quote_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse live price responses into one quote per response and asset, dropping invalid responses."""
    return read_quotes(spark, data_dir)


def tick_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid and late ticks per symbol and day."""
    return ticks.summarise_feed_health(PRICE_TICKS.read(spark, data_dir))


def tick_timing_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's typical tick spacing and arrival delay, to tune its bar interval and allowed lateness."""
    return ticks.compute_timing_quantiles(PRICE_TICKS.read(spark, data_dir))


def price_spikes(
    spark: SparkSession, data_dir: str, *, factor: float = 3.0
) -> DataFrame:
    """Detect outlier ticks far from both neighbours. These are likely bad data and distort a candle's high or low."""
    return ticks.detect_spikes(
        ticks.build_tick_series(PRICE_TICKS.read(spark, data_dir)), factor
    )
