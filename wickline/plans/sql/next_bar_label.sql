-- uses: bars
SELECT symbol, open_time, close, lead(open_time) OVER w AS next_open_time, lead(close) OVER w AS next_close,
    if(next_close > close, 1, 0) AS target_up, next_open_time IS NOT NULL AS label_known
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
