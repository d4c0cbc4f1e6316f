-- uses: prediction_record_scan, next_bar_label
WITH corrected AS (
    SELECT * FROM prediction_record_scan
    WHERE is_valid
    QUALIFY record_id = max(record_id) OVER (PARTITION BY symbol, generated_at)
)
SELECT r.symbol, generated_at, record_id, latest_candle_time, prediction, probability_up,
    close AS bar_close, next_close,
    CASE target_up WHEN 1 THEN 'up' WHEN 0 THEN 'down' END AS actual, prediction = actual AS is_hit
FROM corrected r
LEFT JOIN next_bar_label b ON b.symbol = r.symbol AND b.open_time = latest_candle_time AND label_known
WHERE prediction IN ('up', 'down')
