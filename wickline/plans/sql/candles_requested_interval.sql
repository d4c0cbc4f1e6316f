-- uses: clean_ticks, effective_settings
WITH dated AS (
    SELECT *, requested_minutes AS candle_minutes,
        date_trunc('day', timezone('UTC', min(ts) OVER (PARTITION BY symbol))) AS origin
    FROM clean_ticks JOIN effective_settings USING (symbol)
    WHERE is_valid
)
SELECT symbol, timezone('UTC', time_bucket(to_minutes(candle_minutes), timezone('UTC', ts), origin)) AS open_time,
    candle_minutes, arg_min(price, ts) AS open, max(price) AS high, min(price) AS low, arg_max(price, ts) AS close,
    coalesce(sum(volume), 0) AS volume,
    open_time + to_minutes(candle_minutes) - INTERVAL 1 MILLISECOND AS close_time,
    count(*) AS n_ticks
FROM dated
GROUP BY symbol, open_time, candle_minutes
HAVING count(price) > 0
