-- uses: momentum_on_hourly_candles
SELECT symbol, open_time, close, count(*) OVER (PARTITION BY symbol) AS n_bars, ret_1, dist_sma_20, rsi_14
FROM momentum_on_hourly_candles
QUALIFY open_time = max(open_time) OVER (PARTITION BY symbol)
