-- uses: exponential_averages
SELECT symbol, open_time, ema_12 - ema_26 AS macd_line, signal AS macd_signal, macd_line - signal AS macd_hist,
    macd_line / nullif(close, 0) AS macd_norm
FROM exponential_averages
