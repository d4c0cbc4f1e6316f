-- uses: history_choice
SELECT symbol, open_time, open, high, low, close, volume, close_time,
    0::BIGINT AS num_trades, volume / 2 AS taker_buy_base, volume / 2 * close AS taker_buy_quote
FROM history_choice JOIN attempt_candles USING (symbol, attempt) JOIN effective_settings USING (symbol)
WHERE status = 'ok' AND age <= total_candles
