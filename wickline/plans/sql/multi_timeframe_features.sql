-- uses: momentum_on_candles_15m, momentum_on_hourly_candles, momentum_on_four_hour_candles
SELECT c.symbol, c.open_time, c.close, c.ret_1, c.rsi_14,
    h.open_time AS open_time_60, h.ret_1 AS ret_1_60, h.rsi_14 AS rsi_14_60,
    f.open_time AS open_time_240, f.ret_1 AS ret_1_240, f.rsi_14 AS rsi_14_240
FROM momentum_on_candles_15m c
ASOF LEFT JOIN momentum_on_hourly_candles h ON h.symbol = c.symbol AND c.close_time >= h.close_time
ASOF LEFT JOIN momentum_on_four_hour_candles f ON f.symbol = c.symbol AND c.close_time >= f.close_time
