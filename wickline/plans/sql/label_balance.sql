-- uses: feature_table
SELECT symbol, count(*) AS n_bars, least(n_bars, 49) AS n_warm_up,
    n_bars - n_warm_up - count(target_up) AS n_incomplete, count(target_up) AS n_rows,
    count(*) FILTER (target_up = 1) AS n_up, avg(target_up) AS up_share,
    count(DISTINCT target_up) = 2 AS has_both_labels
FROM bars LEFT JOIN feature_table USING (symbol, open_time)
GROUP BY symbol
