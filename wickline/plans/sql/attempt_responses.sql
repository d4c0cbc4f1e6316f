-- uses: effective_settings
WITH attempts AS (
    SELECT symbol, attempt, run_at, lookback_days, coalesce(width, requested_minutes) AS candle_minutes
    FROM (SELECT symbol, max(run_at) AS run_at FROM chart_payloads GROUP BY symbol)
    JOIN effective_settings USING (symbol),
    (VALUES (1, 2, NULL), (2, 7, 60), (3, 30, 60), (4, 90, 60), (5, 180, 1440)) ladder(attempt, lookback_days, width)
)
SELECT attempts.*, max(payload_id) AS payload_id
FROM attempts LEFT JOIN chart_payloads USING (symbol, run_at, lookback_days)
GROUP BY ALL
