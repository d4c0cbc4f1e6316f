-- uses: fold_class_weights
WITH guesses AS (
    SELECT *, CASE baseline WHEN 'momentum' THEN ret_1 > 0 WHEN 'reversal' THEN ret_1 < 0 ELSE n_up > n_down END AS up
    FROM fold_rows JOIN fold_class_weights USING (symbol, fold),
        unnest(['momentum', 'reversal', 'majority']) rules(baseline)
    WHERE is_test
)
SELECT symbol, fold, baseline, count(*) AS n_test, count(*) FILTER (up::INT = target_up) AS n_hits,
    n_hits / n_test AS accuracy, avg(accuracy) OVER (PARTITION BY symbol, baseline) AS mean_accuracy
FROM guesses
GROUP BY symbol, fold, baseline
