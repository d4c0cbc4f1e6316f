-- uses: feature_table_on_candle_export
SELECT symbol, count(*) AS n_candles, min(open_time) AS first_open_time, max(open_time) AS last_open_time,
    count(target_up) AS n_feature_rows, avg(target_up) AS up_share, max(features.open_time) AS last_feature_time
FROM candle_export LEFT JOIN feature_table_on_candle_export features USING (symbol, open_time)
GROUP BY symbol
