-- uses: feature_table_on_candles_15m
SELECT * EXCLUDE (row_index) FROM feature_table_on_candles_15m
