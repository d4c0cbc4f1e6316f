"""Individual technical indicators computed over all exchange bars."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.columns import alias_expressions
from wickline.operators import indicators
from wickline.operators.bars import priced_bars, read_bars
from wickline.operators.rolling import Formulas, with_formulas
from wickline.sources.tables import CANDLE_FEED


def _compute_indicator(
    spark: SparkSession, data_dir: str, indicator: Formulas, *input_cols: str
) -> DataFrame:
    return with_formulas(read_bars(spark, data_dir, input_cols), indicator).rows()


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return over the last 1, 3, 6 and 12 bars."""
    return _compute_indicator(spark, data_dir, indicators.returns, "close")


def sma_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the close's relative distance from its 5-, 10-, 20- and 50-bar simple moving averages."""
    return _compute_indicator(spark, data_dir, indicators.sma_distance, "close").drop(
        "close"
    )


def ema_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages with spans 12 and 26, and the close's relative distance from each."""
    return _compute_indicator(spark, data_dir, indicators.ema_distance, "close").drop(
        "close"
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) over the last 14 close-to-close changes."""
    return _compute_indicator(spark, data_dir, indicators.rsi, "close").drop("close")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal and histogram, and the MACD line normalised by the close."""
    return _compute_indicator(spark, data_dir, indicators.macd, "close").drop("close")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20 bars, two standard deviations), the close's position in them and their width."""
    return _compute_indicator(spark, data_dir, indicators.bollinger, "close").drop(
        "close"
    )


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of one-bar returns over 10 and 30 bars."""
    return _compute_indicator(spark, data_dir, indicators.volatility, "close").drop(
        "close"
    )


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and its 14-bar average (ATR) normalised by the close."""
    input_cols = ("high", "low", "close")
    return _compute_indicator(spark, data_dir, indicators.true_range, *input_cols).drop(
        *input_cols
    )


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume change, 20-bar volume z-score and taker buy ratio."""
    input_cols = ("volume", "taker_buy_base")
    return _compute_indicator(
        spark, data_dir, indicators.volume_activity, *input_cols
    ).drop(*input_cols)


def next_bar_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether the next bar closes higher, and flag whether the label is known yet."""
    return _compute_indicator(spark, data_dir, indicators.next_bar, "close")


def candle_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's body, wicks and range relative to its price."""
    return priced_bars(CANDLE_FEED.read(spark, data_dir)).selectExpr(
        "symbol", "open_time", *alias_expressions(indicators.CANDLE_SHAPE_FORMULAS)
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's weekday and a cyclical encoding of its UTC time of day."""
    return priced_bars(CANDLE_FEED.read(spark, data_dir)).selectExpr(
        "symbol", "open_time", *alias_expressions(indicators.CALENDAR_FORMULAS)
    )


def indicator_period_sweep(
    spark: SparkSession, data_dir: str, *, periods: Sequence[int] = (7, 21, 200)
) -> DataFrame:
    """Compute the configurable indicators for each of `periods` in a single pass over the bars."""
    bars = read_bars(spark, data_dir, ["high", "low", "close"])
    with_indicators = with_formulas(
        bars, *(partial(indicators.adjustable, period=period) for period in periods)
    )
    stack_rows = (
        ", ".join(
            [
                str(period),
                *(f"{name}_{period}" for name in indicators.CONFIGURABLE_INDICATORS),
            ]
        )
        for period in periods
    )
    output_cols = ", ".join(["period_bars", *indicators.CONFIGURABLE_INDICATORS])
    return with_indicators.rows(
        "symbol",
        "open_time",
        f"stack({len(periods)}, {', '.join(stack_rows)}) AS ({output_cols})",
    )
