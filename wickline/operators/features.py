"""Build the feature table: 28 features and the next-bar label for every bar with a complete feature set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.numeric import is_finite
from wickline.operators import indicators
from wickline.operators.bars import read_bars
from wickline.operators.rolling import (
    WindowTerms,
    collect_window_terms,
    get_lookback_rows,
    with_formulas,
)
from wickline.operators.series import Series
from wickline.sources.tables import Schema

# Feature order used by every feature vector and exported file.
FEATURES = (
    "ret_1",
    "ret_3",
    "ret_6",
    "ret_12",
    "dist_sma_5",
    "dist_sma_10",
    "dist_sma_20",
    "dist_sma_50",
    "dist_ema_12",
    "dist_ema_26",
    "rsi_14",
    "macd_hist",
    "macd_norm",
    "bb_pct_b",
    "bb_width",
    "volatility_10",
    "volatility_30",
    "atr_14",
    "volume_chg",
    "volume_z_20",
    "taker_buy_ratio",
    "body_pct",
    "upper_wick",
    "lower_wick",
    "high_low_range",
    "hour_sin",
    "hour_cos",
    "day_of_week",
)
FEATURE_SCHEMA: Schema = {**dict.fromkeys(FEATURES, "double"), "day_of_week": "int"}
FEATURE_VECTOR = f"array({', '.join(FEATURES)})"
EXPLODE_FEATURES = f"posexplode({FEATURE_VECTOR}) AS (place, value)"
FEATURE_NAME = f"array({', '.join(map(repr, FEATURES))})[place]"
MODEL_ROW_SCHEMA: Schema = {
    "symbol": "string",
    "open_time": "timestamp",
    "close": "double",
    **FEATURE_SCHEMA,
    "target_up": "int",
    "label_known": "boolean",
}

# The bar columns that the features are computed from.
FEATURE_INPUTS = ("open", "high", "low", "close", "volume", "taker_buy_base")

# Number of leading bars in a series for which the 50-bar SMA is undefined.
WARM_UP_BARS = 49

_INDICATORS = (
    indicators.returns,
    indicators.sma_distance,
    indicators.ema_distance,
    indicators.rsi,
    indicators.macd,
    indicators.bollinger,
    indicators.volatility,
    indicators.true_range,
    indicators.volume_activity,
    indicators.next_bar,
)

# Check each feature separately: a single predicate over all 28 makes Spark's constraint inference exponential.
_HAS_ALL_FEATURES = " AND ".join(map(is_finite, FEATURES))


def _build_model_formulas(terms: WindowTerms) -> dict[str, str]:
    formulas = {**indicators.CANDLE_SHAPE_FORMULAS, **indicators.CALENDAR_FORMULAS}
    for indicator in _INDICATORS:
        formulas |= indicator(terms)
    return {name: formulas[name] for name in (*FEATURES, "target_up", "label_known")}


# Number of bars needed to compute a row's features, including the current bar.
FEATURE_LOOKBACK = get_lookback_rows(_build_model_formulas)
EMA_SPANS = tuple(collect_window_terms(_build_model_formulas)[0].spans)


def compute_features(
    bars: Series, known_gaps: Mapping[int, str] | None = None
) -> Series:
    """Return the bars that have all 28 features, with `target_up` and `label_known`. The last bar is retained."""
    return with_formulas(bars, _build_model_formulas, known_gaps=known_gaps).where(
        _HAS_ALL_FEATURES
    )


def read_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = tuple(MODEL_ROW_SCHEMA)
) -> Series:
    """Read the exchange feed in `data_dir`, compute its features and select the given columns."""
    return compute_features(read_bars(spark, data_dir, FEATURE_INPUTS)).select(*columns)


def _flag_complete_bars(bars: Series) -> Series:
    return with_formulas(
        bars, _build_model_formulas, lambda terms: {"bar": terms.position}
    ).extend(complete=_HAS_ALL_FEATURES)


def get_latest_features(bars: Series) -> DataFrame:
    """Return each series' latest feature row, its feature row count and the number of trailing incomplete bars."""
    columns = ("open_time", "close", *FEATURES)
    latest_df = (
        _flag_complete_bars(bars)
        .extend(usable_bar="IF(complete, bar, NULL)")
        .summarise(
            **{name: f"max_by({name}, usable_bar)" for name in columns},
            rows_used="count(usable_bar)",
            bars_behind="max(bar) - max(usable_bar)",
        )
    )
    return latest_df.where("rows_used > 0")


def summarise_labels(bars: Series) -> DataFrame:
    """Return each series' counts of complete, warm-up and incomplete bars, and its share of up labels."""
    counts_df = _flag_complete_bars(bars).summarise(
        n_bars="count(*)",
        n_rows="count_if(complete)",
        n_up="count_if(complete AND target_up = 1)",
    )
    warm_up_expr = f"least(n_bars, {WARM_UP_BARS})"
    return counts_df.selectExpr(
        *bars.keys,
        "n_bars",
        f"{warm_up_expr} AS n_warm_up",
        f"n_bars - {warm_up_expr} - n_rows AS n_incomplete",
        "n_rows",
        "n_up",
        "try_divide(n_up, n_rows) AS up_share",
        "n_up > 0 AND n_up < n_rows AS has_both_labels",
    )
