-- uses: prediction_outcomes
WITH last_calls AS (
    SELECT record_id, is_hit FROM prediction_outcomes
    WHERE is_hit IS NOT NULL
    QUALIFY generated_at = max(generated_at) OVER (PARTITION BY symbol, latest_candle_time)
)
SELECT symbol, count(*) AS n_bars, count(*) FILTER (is_hit) AS n_hits, n_hits / n_bars AS accuracy,
    avg(walk_forward_accuracy) AS claimed_accuracy, (2 * n_hits - n_bars) / sqrt(n_bars) AS z_score,
    CASE WHEN z_score > 1.96 THEN 'better' WHEN z_score < -1.96 THEN 'worse' ELSE 'coin_flip' END AS verdict
FROM last_calls JOIN prediction_record_scan USING (record_id)
GROUP BY symbol
