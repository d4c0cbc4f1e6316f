-- uses: prediction_outcomes
WITH days AS (
    SELECT symbol, timezone('UTC', generated_at)::DATE AS report_date, count(*) AS n_predictions,
        count(is_hit) AS n_settled, count(*) FILTER (is_hit) AS n_hits
    FROM prediction_outcomes
    GROUP BY ALL
)
SELECT *, n_hits / nullif(n_settled, 0) AS accuracy,
    sum(n_hits) OVER last_week / nullif(sum(n_settled) OVER last_week, 0) AS accuracy_7d,
    sum(n_hits) OVER so_far / nullif(sum(n_settled) OVER so_far, 0) AS accuracy_to_date
FROM days
WINDOW so_far AS (PARTITION BY symbol ORDER BY report_date),
    last_week AS (PARTITION BY symbol ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)
