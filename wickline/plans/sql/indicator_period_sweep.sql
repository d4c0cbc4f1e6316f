-- uses: period_indicators, exponential_averages
SELECT symbol, open_time, period_bars, rsi_n, atr_n, bb_pct_b, bb_width,
    close / nullif(CASE period_bars WHEN 7 THEN ema_7 WHEN 21 THEN ema_21 ELSE ema_200 END, 0) - 1 AS dist_ema_n
FROM period_indicators JOIN exponential_averages USING (symbol, open_time)
WHERE period_bars IN (7, 21, 200)
