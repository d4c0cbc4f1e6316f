-- uses: candle_csv_load
SELECT * EXCLUDE (line_id, status)
FROM candle_csv_load
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY line_id DESC) = 1
    AND open + high + low + close IS NOT NULL
