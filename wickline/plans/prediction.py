"""Predictions and feature importance from each symbol's boosted tree model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.functions import display
from wickline.models import comparison, trees
from wickline.operators.candles import resample_to_timeframes
from wickline.operators.features import FEATURE_INPUTS, compute_features, read_features
from wickline.operators.ticks import build_tick_series
from wickline.sources.tables import PRICE_TICKS


def multi_timeframe_direction(
    spark: SparkSession, data_dir: str, *, widths: Sequence[int] = (60, 240)
) -> DataFrame:
    """Predict each symbol's next-bar direction per timeframe from the tick feed, and flag whether they agree."""
    candles = resample_to_timeframes(
        build_tick_series(PRICE_TICKS.read(spark, data_dir)), widths
    )
    scored_df = trees.score_newest(
        compute_features(candles.select(*FEATURE_INPUTS).recounted())
    )
    predictions_df = scored_df.where("probability_up IS NOT NULL").selectExpr(
        *candles.keys,
        "latest_candle_time",
        "latest_close_price",
        "rows_used",
        "probability_up",
        f"{display.direction('probability_up')} AS prediction",
    )
    symbol_window = "OVER (PARTITION BY symbol)"
    all_agree = f"min(prediction) {symbol_window} = max(prediction) {symbol_window}"
    return predictions_df.selectExpr(
        "*", f"IF(count(*) {symbol_window} > 1, {all_agree}, NULL) AS timeframes_agree"
    )


def last_label_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much training on the last bar's placeholder label biases each symbol's prediction."""
    return comparison.last_label_effect(read_features(spark, data_dir))


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 28 features by their share of the split gain in each symbol's boosted trees."""
    return trees.feature_importance(read_features(spark, data_dir))
