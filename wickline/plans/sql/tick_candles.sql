-- uses: clean_ticks
SELECT symbol, candle_minutes, time_bucket(to_minutes(candle_minutes), ts) AS open_time,
    arg_min(price, ts) AS open, max(price) AS high, min(price) AS low, arg_max(price, ts) AS close,
    coalesce(sum(volume), 0) AS volume,
    open_time + to_minutes(candle_minutes) - INTERVAL 1 MILLISECOND AS close_time,
    count(*) AS n_ticks, max(ts) AS last_ts
FROM clean_ticks, unnest([15, 60, 240, 1440]) widths(candle_minutes)
GROUP BY symbol, candle_minutes, open_time
HAVING count(price) > 0
