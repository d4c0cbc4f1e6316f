-- uses: fold_scaling, feature_values
SELECT symbol, feature, n_train, count(*) AS n_test,
    avg((value - train_mean) / train_scale) FILTER (NOT is_constant) AS mean_shift,
    stddev_pop(value / train_scale) FILTER (NOT is_constant) AS spread_ratio
FROM fold_scaling JOIN feature_values USING (symbol, feature)
WHERE fold = 0 AND row_index >= n_train
GROUP BY ALL
