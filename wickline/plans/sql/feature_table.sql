-- uses: price_indicators, volume_features, candle_shape, calendar_features, next_bar_label
WITH joined AS (
    SELECT symbol, open_time, close, ret_1, ret_3, ret_6, ret_12, dist_sma_5, dist_sma_10, dist_sma_20, dist_sma_50,
        dist_ema_12, dist_ema_26, rsi_14, macd_hist, macd_norm, bb_pct_b, bb_width, volatility_10, volatility_30,
        atr_14, volume_chg, volume_z_20, taker_buy_ratio, body_pct, upper_wick, lower_wick, high_low_range,
        hour_sin, hour_cos, day_of_week, target_up, label_known
    FROM price_indicators
    JOIN volume_features USING (symbol, open_time)
    JOIN candle_shape USING (symbol, open_time)
    JOIN calendar_features USING (symbol, open_time)
    JOIN next_bar_label USING (symbol, open_time, close)
)
SELECT symbol, open_time, row_number() OVER (PARTITION BY symbol ORDER BY open_time) - 1 AS row_index,
    * EXCLUDE (symbol, open_time)
FROM joined
WHERE COLUMNS(*) IS NOT NULL
