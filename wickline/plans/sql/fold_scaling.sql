-- uses: walk_forward_splits, feature_values
SELECT symbol, fold, feature, count(*) AS n_train, avg(value) AS train_mean,
    if(stddev_pop(value) < 1e-12, 1, stddev_pop(value)) AS train_scale, stddev_pop(value) < 1e-12 AS is_constant
FROM walk_forward_splits JOIN feature_values USING (symbol)
WHERE row_index < train_end
GROUP BY ALL
