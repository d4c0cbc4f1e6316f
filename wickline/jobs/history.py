"""Jobs that build each symbol's candle history from stored ticks or bars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.rejections import write_rejected_symbols
from wickline.operators import bars, ladder
from wickline.operators.candles import OHLCV, fill_gaps_from_ticks
from wickline.runtime import resolve_output_dir
from wickline.sources.settings import read_settings, with_settings
from wickline.sources.tables import CANDLE_FEED, PRICE_TICKS
from wickline.stores.export import publish


def _find_excluded_symbols(feed: DataFrame, candles: DataFrame) -> DataFrame:
    return (
        feed.select("symbol")
        .distinct()
        .join(candles.where("bar_index = 0"), "symbol", "left_anti")
    )


def tick_adaptive_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime,
) -> DataFrame:
    """Build each symbol's candles using the first lookback and bar interval that yield enough history.

    Writes `candles`. Excluded symbols go to `rejected` with a reason.
    """
    output_path = resolve_output_dir(spark, output_dir)
    feed = PRICE_TICKS.read(spark, data_dir)
    settings = read_settings(spark, data_dir)
    histories = ladder.build_tick_histories(feed, settings, as_of)
    candles = publish(
        histories.rows(
            "symbol", "open_time", "attempt", "candle_minutes", *OHLCV, "bar_index"
        ),
        f"{output_path}/candles",
    )
    rejected = with_settings(_find_excluded_symbols(feed, candles), settings)
    write_rejected_symbols(
        rejected.selectExpr(
            "symbol", "IF(is_valid, 'too_short', 'bad_interval') AS reason"
        ),
        output_path,
    )
    return candles.drop("bar_index")


def recent_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each symbol's latest exchange bars, up to its configured limit.

    Writes `candles`. Symbols with fewer than 50 bars go to `rejected`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    feed = CANDLE_FEED.read(spark, data_dir)
    recent = bars.select_recent_bars(
        bars.build_bar_series(feed), read_settings(spark, data_dir)
    )
    candles = publish(
        recent.rows("symbol", "open_time", "bar_index", *bars.BAR_VALUE_COLUMNS),
        f"{output_path}/candles",
    )
    write_rejected_symbols(
        _find_excluded_symbols(feed, candles).selectExpr(
            "symbol", "'too_short' AS reason"
        ),
        output_path,
    )
    return candles


def candle_source_failover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fall back to candles built from ticks during exchange outages and after an exchange feed ends.

    Writes `candles` with a `source` column. A rerun replaces a fallback candle once its exchange bar has arrived.
    """
    combined = fill_gaps_from_ticks(
        bars.read_bars(spark, data_dir), PRICE_TICKS.read(spark, data_dir)
    )
    return publish(combined, f"{resolve_output_dir(spark, output_dir)}/candles")
