-- uses: attempt_responses, payload_ticks
WITH dated AS (
    SELECT *, date_trunc('day', timezone('UTC', min(ts) OVER (PARTITION BY payload_id))) AS origin
    FROM payload_ticks JOIN attempt_responses USING (payload_id, symbol, lookback_days)
    WHERE candle_minutes IS NOT NULL
)
SELECT symbol, attempt,
    timezone('UTC', time_bucket(to_minutes(candle_minutes), timezone('UTC', ts), origin)) AS open_time,
    arg_min(price, ts) AS open, max(price) AS high, min(price) AS low, arg_max(price, ts) AS close,
    coalesce(sum(volume), 0) AS volume,
    open_time + to_minutes(candle_minutes) - INTERVAL 1 MILLISECOND AS close_time,
    row_number() OVER (PARTITION BY symbol, attempt ORDER BY open_time DESC) AS age
FROM dated
GROUP BY symbol, attempt, open_time, candle_minutes
HAVING count(price) > 0
