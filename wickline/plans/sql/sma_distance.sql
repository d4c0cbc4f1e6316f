-- uses: bars
SELECT symbol, open_time,
    if(row_number() OVER w >= 5, close / nullif(avg(close) OVER (w ROWS 4 PRECEDING), 0) - 1, NULL) AS dist_sma_5,
    if(row_number() OVER w >= 10, close / nullif(avg(close) OVER (w ROWS 9 PRECEDING), 0) - 1, NULL) AS dist_sma_10,
    if(row_number() OVER w >= 20, close / nullif(avg(close) OVER (w ROWS 19 PRECEDING), 0) - 1, NULL) AS dist_sma_20,
    if(row_number() OVER w >= 50, close / nullif(avg(close) OVER (w ROWS 49 PRECEDING), 0) - 1, NULL) AS dist_sma_50
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
