"""Read-only analytical queries. Each takes `(spark, data_dir)` and returns a DataFrame."""

from wickline.plans.candles import (
    candle_rollup,
    candles_15m,
    candles_multi_timeframe,
    candles_requested_interval,
    resampled_vs_exchange,
)
from wickline.plans.features import (
    feature_drift,
    feature_label_correlation,
    feature_quantiles_approx,
    feature_table,
    intraday_seasonality,
    label_balance,
    latest_features,
    multi_timeframe_features,
    tick_momentum_snapshot,
)
from wickline.plans.history import (
    candle_counts_approx,
    candle_gaps,
    history_choice,
    ladder_attempts,
    series_coverage,
    series_settings,
)
from wickline.plans.indicators import (
    average_true_range,
    bar_returns,
    bollinger_bands,
    calendar_features,
    candle_shape,
    ema_distance,
    indicator_period_sweep,
    macd,
    next_bar_label,
    return_volatility,
    rsi,
    sma_distance,
    volume_features,
)
from wickline.plans.monitoring import (
    accuracy_over_time,
    coin_flip_test,
    dashboard_view,
    prediction_outcomes,
    probability_calibration,
    quotes_with_prediction,
    record_consistency,
    refresh_gaps,
    returns_after_fees,
)
from wickline.plans.prediction import (
    last_label_bias,
    multi_timeframe_direction,
    tree_feature_importance,
)
from wickline.plans.quality import (
    payload_audit,
    price_spikes,
    spot_quote_scan,
    tick_feed_health,
    tick_timing_approx,
)

__all__ = [
    "accuracy_over_time",
    "average_true_range",
    "bar_returns",
    "bollinger_bands",
    "calendar_features",
    "candle_counts_approx",
    "candle_gaps",
    "candle_rollup",
    "candle_shape",
    "candles_15m",
    "candles_multi_timeframe",
    "candles_requested_interval",
    "coin_flip_test",
    "dashboard_view",
    "ema_distance",
    "feature_drift",
    "feature_label_correlation",
    "feature_quantiles_approx",
    "feature_table",
    "history_choice",
    "indicator_period_sweep",
    "intraday_seasonality",
    "label_balance",
    "ladder_attempts",
    "last_label_bias",
    "latest_features",
    "macd",
    "multi_timeframe_direction",
    "multi_timeframe_features",
    "next_bar_label",
    "payload_audit",
    "prediction_outcomes",
    "price_spikes",
    "probability_calibration",
    "quotes_with_prediction",
    "record_consistency",
    "refresh_gaps",
    "resampled_vs_exchange",
    "return_volatility",
    "returns_after_fees",
    "rsi",
    "series_coverage",
    "series_settings",
    "sma_distance",
    "spot_quote_scan",
    "tick_feed_health",
    "tick_momentum_snapshot",
    "tick_timing_approx",
    "tree_feature_importance",
    "volume_features",
]
