-- uses: feature_table, feature_table_on_first_delivery_bars
SELECT now.* EXCLUDE (row_index),
    CASE WHEN was.symbol IS NULL THEN 'new'
         WHEN (was.target_up, was.label_known) != (now.target_up, now.label_known) THEN 'relabelled'
         ELSE 'kept' END AS row_state
FROM feature_table now LEFT JOIN feature_table_on_first_delivery_bars was USING (symbol, open_time)
