-- uses: prediction_outcomes
SELECT coalesce(r.model_type, 'unknown') AS model_type, least(floor(o.probability_up * 10), 9)::INT AS band,
    count(*) AS n_predictions, avg(o.probability_up) AS mean_probability, avg((actual = 'up')::INT) AS up_share,
    avg(is_hit::INT) AS accuracy, avg((o.probability_up - (actual = 'up')::INT) ** 2) AS brier_score
FROM prediction_outcomes o JOIN prediction_record_scan r USING (record_id)
WHERE is_hit IS NOT NULL AND o.probability_up BETWEEN 0 AND 1
GROUP BY ALL
