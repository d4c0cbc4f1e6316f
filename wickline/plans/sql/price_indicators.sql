-- uses: bar_returns, sma_distance, ema_distance, rsi, macd, bollinger_bands, return_volatility, average_true_range
SELECT *
FROM bar_returns
JOIN sma_distance USING (symbol, open_time)
JOIN ema_distance USING (symbol, open_time)
JOIN rsi USING (symbol, open_time)
JOIN macd USING (symbol, open_time)
JOIN bollinger_bands USING (symbol, open_time)
JOIN return_volatility USING (symbol, open_time)
JOIN average_true_range USING (symbol, open_time)
