-- uses: prediction_outcomes
SELECT symbol, count(*) AS n_predictions, count(is_hit) AS n_settled, count(*) FILTER (is_hit) AS n_hits,
    n_hits / nullif(n_settled, 0) AS accuracy, max(generated_at) FILTER (is_hit IS NOT NULL) AS last_settled_at
FROM prediction_outcomes
GROUP BY symbol
