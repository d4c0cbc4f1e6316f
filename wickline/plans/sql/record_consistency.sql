-- uses: prediction_record_scan
SELECT record_id, symbol,
    probability_up NOT BETWEEN 0 AND 1 AS bad_probability,
    CASE WHEN probability_up IS NOT NULL AND prediction IS NOT NULL
         THEN NOT ((prediction = 'up' AND probability_up >= 0.5) OR (prediction = 'down' AND probability_up <= 0.5))
    END AS bad_direction,
    abs(confidence_pct - 200 * abs(probability_up - 0.5)) > 0.015 AS bad_confidence,
    CASE WHEN list_count(walk_forward_folds) = len(walk_forward_folds)
         THEN abs(walk_forward_accuracy - coalesce(list_avg(walk_forward_folds), 0.5)) > 0.00011
    END AS bad_accuracy,
    coalesce(NOT (bad_probability OR bad_direction OR bad_confidence OR bad_accuracy), false) AS is_consistent
FROM prediction_record_scan
WHERE is_valid
