-- uses: prediction_record_scan
SELECT symbol, * EXCLUDE (symbol, is_valid), count(*) OVER (PARTITION BY symbol) AS n_records
FROM prediction_record_scan
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY generated_at DESC, record_id DESC) = 1
