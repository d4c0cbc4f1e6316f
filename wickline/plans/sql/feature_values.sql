-- uses: feature_table
UNPIVOT (SELECT * EXCLUDE (close) FROM feature_table)
ON COLUMNS(* EXCLUDE (symbol, open_time, row_index, target_up, label_known))
INTO NAME feature VALUE value
