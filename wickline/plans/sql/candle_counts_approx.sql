SELECT symbol, lookback_days, candle_minutes, count(*) AS n_rows,
    count(DISTINCT time_bucket(to_minutes(candle_minutes), ts)) AS estimated_candles,
    estimated_candles >= 400 AS likely_enough
FROM price_ticks, (VALUES (2, 15), (7, 60), (30, 60), (90, 60), (180, 1440)) ladder(lookback_days, candle_minutes)
WHERE isfinite(price) AND ts < '2025-07-01 00:00:00+00'
    AND ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_hours(24 * lookback_days)
GROUP BY symbol, lookback_days, candle_minutes
