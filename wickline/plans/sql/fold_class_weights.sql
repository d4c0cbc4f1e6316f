-- uses: fold_rows
SELECT symbol, fold, count(*) AS n_train, count(*) FILTER (target_up = 1) AS n_up,
    count(*) FILTER (target_up = 0) AS n_down, n_up > 0 AND n_down > 0 AS is_trainable,
    if(is_trainable, n_train / (2 * n_up), NULL) AS weight_up,
    if(is_trainable, n_train / (2 * n_down), NULL) AS weight_down
FROM fold_rows
WHERE NOT is_test
GROUP BY symbol, fold
