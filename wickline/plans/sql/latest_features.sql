-- uses: feature_table
WITH newest AS (
    SELECT * EXCLUDE (row_index, target_up, label_known), count(*) OVER (PARTITION BY symbol) AS rows_used
    FROM feature_table
    QUALIFY open_time = max(open_time) OVER (PARTITION BY symbol)
)
SELECT *,
    (SELECT count(*) FROM bars WHERE bars.symbol = newest.symbol AND bars.open_time > newest.open_time) AS bars_behind
FROM newest
