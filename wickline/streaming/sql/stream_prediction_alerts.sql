-- uses: prediction_record_scan
WITH alerts AS (
    SELECT record_id, symbol, published_at, generated_at, prediction, confidence_pct
    FROM prediction_record_scan r
    WHERE is_valid AND NOT EXISTS (
        SELECT 1 FROM prediction_record_scan e
        WHERE e.symbol = r.symbol AND (e.published_at, e.record_id) < (r.published_at, r.record_id)
            AND e.generated_at >= r.generated_at
    )
)
SELECT *, lag(prediction) OVER (PARTITION BY symbol ORDER BY published_at, record_id) AS previous_prediction,
    coalesce(previous_prediction || '>' || prediction IN ('up>down', 'down>up'), false) AS is_flip
FROM alerts
