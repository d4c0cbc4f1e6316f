-- uses: bar_returns, sma_distance, rsi
SELECT symbol, open_time, close_time, close, ret_1, dist_sma_20, rsi_14
FROM bars
JOIN bar_returns USING (symbol, open_time, close)
JOIN sma_distance USING (symbol, open_time)
JOIN rsi USING (symbol, open_time)
