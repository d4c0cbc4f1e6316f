-- uses: feature_values
SELECT symbol, feature, count(*) AS n_rows,
    avg(value) FILTER (target_up = 1) AS mean_up, avg(value) FILTER (target_up = 0) AS mean_down,
    if(count(DISTINCT target_up) = 2 AND stddev_pop(value) >= 1e-12, corr(value, target_up), NULL) AS correlation
FROM feature_values
WHERE label_known
GROUP BY ALL
