-- uses: tick_candles
SELECT * EXCLUDE (candle_minutes, close_time) FROM tick_candles WHERE candle_minutes = 60
