-- uses: feature_table_on_file_bars
SELECT file_bars.*, features.* EXCLUDE (symbol, open_time, row_index, close, label_known)
FROM file_bars JOIN feature_table_on_file_bars features USING (symbol, open_time)
