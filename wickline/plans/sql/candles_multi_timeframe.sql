-- uses: tick_candles
SELECT * EXCLUDE (last_ts) FROM tick_candles WHERE candle_minutes IN (60, 240, 1440)
