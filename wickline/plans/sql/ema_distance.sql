-- uses: exponential_averages
SELECT symbol, open_time, ema_12, ema_26,
    (close - ema_12) / nullif(ema_12, 0) AS dist_ema_12, (close - ema_26) / nullif(ema_26, 0) AS dist_ema_26
FROM exponential_averages
