-- uses: next_bar_label
SELECT floor((epoch_us(close_time) + 1000 - epoch_us(open_time)) / 60000000)::BIGINT AS candle_minutes,
    (isodow(timezone('UTC', open_time)) - 1)::INT AS day_of_week, hour(timezone('UTC', open_time))::INT AS hour_of_day,
    count(*) AS n_bars, count(DISTINCT symbol) AS n_symbols, avg(target_up) AS up_share,
    avg(next_close / nullif(close, 0) - 1) AS mean_next_return
FROM bars JOIN next_bar_label USING (symbol, open_time, close)
WHERE label_known
GROUP BY ALL
