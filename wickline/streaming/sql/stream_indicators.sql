-- uses: price_indicators
SELECT symbol, open_time, close, count(*) OVER (PARTITION BY symbol) AS n_bars,
    ret_1, ema_12, ema_26, macd_hist, rsi_14, bb_pct_b, atr_14
FROM price_indicators
QUALIFY open_time = max(open_time) OVER (PARTITION BY symbol)
