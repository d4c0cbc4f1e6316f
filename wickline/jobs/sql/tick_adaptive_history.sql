-- uses: clean_ticks, effective_settings
WITH dated AS (
    SELECT *, coalesce(width, requested_minutes) AS candle_minutes,
        date_trunc('day', timezone('UTC', min(ts) OVER (PARTITION BY symbol, attempt))) AS origin
    FROM clean_ticks JOIN effective_settings USING (symbol),
        (VALUES (1, 2, NULL), (2, 7, 60), (3, 30, 60), (4, 90, 60), (5, 180, 1440)) ladder(attempt, lookback, width)
    WHERE is_valid AND ts < '2025-07-01 00:00:00+00'
        AND ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_hours(24 * lookback)
), candles AS (
    SELECT symbol, timezone('UTC', time_bucket(to_minutes(candle_minutes), timezone('UTC', ts), origin)) AS open_time,
        attempt, candle_minutes,
        arg_min(price, ts) AS open, max(price) AS high, min(price) AS low, arg_max(price, ts) AS close,
        coalesce(sum(volume), 0) AS volume
    FROM dated
    GROUP BY ALL
    HAVING count(price) > 0
), chosen AS (
    SELECT symbol, attempt, total_candles, count(*) AS n
    FROM candles JOIN effective_settings USING (symbol)
    GROUP BY symbol, attempt, total_candles, min_required
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY if(n >= min_required, attempt, NULL) NULLS LAST, n DESC, attempt
    ) = 1
)
SELECT candles.*
FROM candles JOIN chosen USING (symbol, attempt)
WHERE n >= 50
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) <= total_candles
