"""The model feature table and feature statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import folds, indicators, profiles
from wickline.operators.bars import read_bars
from wickline.operators.candles import resample_ticks
from wickline.operators.features import (
    FEATURE_INPUTS,
    FEATURES,
    summarise_labels,
    get_latest_features,
    read_features,
)
from wickline.operators.rolling import evaluate_at_latest_bar
from wickline.operators.ticks import build_tick_series
from wickline.operators.timeframes import compute_multi_timeframe_momentum
from wickline.sources.tables import PRICE_TICKS


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28 features and the next-bar label over each symbol's full exchange history."""
    indexed_features = read_features(spark, data_dir).numbered("row_index", "n_rows")
    return indexed_features.rows(
        "symbol",
        "open_time",
        "row_index",
        "close",
        *FEATURES,
        "target_up",
        "label_known",
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest complete feature row for scoring, along with its staleness."""
    return get_latest_features(read_bars(spark, data_dir, FEATURE_INPUTS))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts of usable and dropped training bars and the share of up labels per symbol."""
    return summarise_labels(read_bars(spark, data_dir, FEATURE_INPUTS))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the next-bar label per symbol."""
    return profiles.compute_label_correlations(read_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each symbol's feature drift since its first training window, as a signal for retraining."""
    return profiles.compute_feature_drift(
        folds.build_holdout_examples(read_features(spark, data_dir, FEATURES))
    )


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature across all symbols, for outlier detection and binning."""
    return profiles.compute_feature_quantiles(read_features(spark, data_dir))


def intraday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next-bar direction and return by interval, weekday and hour, the basis of the calendar features."""
    return profiles.compute_seasonality(
        read_bars(spark, data_dir, ["close", "close_time"])
    )


def tick_momentum_snapshot(
    spark: SparkSession, data_dir: str, *, minutes: int = 60
) -> DataFrame:
    """Compute each symbol's latest close, return, 20-bar SMA distance and RSI, on hourly bars by default."""
    candles = resample_ticks(
        build_tick_series(PRICE_TICKS.read(spark, data_dir)), minutes
    ).select("close")
    latest_df = evaluate_at_latest_bar(
        candles,
        partial(indicators.returns, periods=[1]),
        partial(indicators.sma_distance, periods=[20]),
        indicators.rsi,
    )
    return latest_df.selectExpr(
        "symbol", "open_time", "close", "n_bars", "ret_1", "dist_sma_20", "rsi_14"
    )


def multi_timeframe_features(
    spark: SparkSession,
    data_dir: str,
    *,
    minutes: int = 15,
    wider: Sequence[int] = (60, 240),
) -> DataFrame:
    """Enrich each candle with the momentum of the latest closed candle of each higher timeframe in `wider`."""
    return compute_multi_timeframe_momentum(
        build_tick_series(PRICE_TICKS.read(spark, data_dir)), minutes, wider
    )
