-- uses: bars
SELECT symbol, open_time, close,
    close / nullif(lag(close, 1) OVER w, 0) - 1 AS ret_1,
    close / nullif(lag(close, 3) OVER w, 0) - 1 AS ret_3,
    close / nullif(lag(close, 6) OVER w, 0) - 1 AS ret_6,
    close / nullif(lag(close, 12) OVER w, 0) - 1 AS ret_12
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
