-- uses: fold_scaling, fold_class_weights
SELECT symbol, fold, open_time, row_index >= train_end AS is_test,
    list((value - train_mean) / train_scale ORDER BY list_position([
        'ret_1', 'ret_3', 'ret_6', 'ret_12', 'dist_sma_5', 'dist_sma_10', 'dist_sma_20', 'dist_sma_50',
        'dist_ema_12', 'dist_ema_26', 'rsi_14', 'macd_hist', 'macd_norm', 'bb_pct_b', 'bb_width', 'volatility_10',
        'volatility_30', 'atr_14', 'volume_chg', 'volume_z_20', 'taker_buy_ratio', 'body_pct', 'upper_wick',
        'lower_wick', 'high_low_range', 'hour_sin', 'hour_cos', 'day_of_week'], feature)) AS features,
    target_up,
    CASE WHEN row_index < train_end THEN if(target_up = 1, weight_up, weight_down) END AS weight
FROM walk_forward_splits
JOIN fold_class_weights USING (symbol, fold)
JOIN feature_values USING (symbol)
JOIN fold_scaling USING (symbol, fold, feature)
WHERE is_trainable AND row_index < test_end
GROUP BY ALL
