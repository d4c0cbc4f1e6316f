-- uses: tick_candles
SELECT * EXCLUDE (candle_minutes, n_ticks, last_ts),
    0::BIGINT AS num_trades, volume / 2 AS taker_buy_base, volume / 2 * close AS taker_buy_quote
FROM tick_candles
WHERE candle_minutes = 15
