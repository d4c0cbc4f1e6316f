-- uses: ladder_attempts
WITH chosen AS (
    SELECT symbol, attempt, payload_id, candle_minutes, n_candles
    FROM ladder_attempts JOIN effective_settings USING (symbol)
    WHERE is_valid AND n_candles IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY if(n_candles >= min_required, attempt, NULL) NULLS LAST, n_candles DESC, attempt
    ) = 1
), kept AS (
    SELECT symbol, list(open_time ORDER BY open_time) AS starts
    FROM chosen JOIN attempt_candles USING (symbol, attempt) JOIN effective_settings USING (symbol)
    WHERE n_candles >= 50 AND age <= total_candles
    GROUP BY symbol
)
SELECT symbol,
    CASE WHEN NOT is_valid THEN 'bad_interval'
         WHEN n_candles IS NULL THEN 'no_data'
         WHEN n_candles < 50 THEN 'too_short'
         ELSE 'ok' END AS status,
    attempt, payload_id, candle_minutes, n_candles,
    len(starts) AS n_kept, starts[1] AS first_open_time, starts[-1] AS last_open_time,
    if(len(starts) = 1, requested_minutes, (epoch_us(starts[2]) - epoch_us(starts[1])) // 60000000) AS interval_minutes
FROM (SELECT DISTINCT symbol FROM ladder_attempts)
JOIN effective_settings USING (symbol) LEFT JOIN chosen USING (symbol) LEFT JOIN kept USING (symbol)
