-- uses: prediction_record_scan
WITH stretches AS (
    SELECT symbol, generated_at AS gap_start,
        lead(generated_at) OVER (PARTITION BY symbol ORDER BY generated_at) AS next
    FROM (SELECT DISTINCT symbol, generated_at FROM prediction_record_scan WHERE is_valid)
)
SELECT symbol, gap_start, coalesce(next, TIMESTAMPTZ '2025-07-01 00:00:00+00') AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes, gap_minutes // 60 - 1 AS missed_runs,
    next IS NULL AS is_ongoing
FROM stretches
WHERE gap_end > gap_start + INTERVAL 2 HOUR
