-- uses: tick_candles
SELECT *, volume / 2 AS taker_buy_base FROM tick_candles WHERE candle_minutes = 240
