-- uses: bar_returns
SELECT symbol, open_time,
    if(count(ret_1) OVER short = 10, stddev_samp(ret_1) OVER short, NULL) AS volatility_10,
    if(count(ret_1) OVER long = 30, stddev_samp(ret_1) OVER long, NULL) AS volatility_30
FROM bar_returns
WINDOW short AS (PARTITION BY symbol ORDER BY open_time ROWS 9 PRECEDING),
    long AS (PARTITION BY symbol ORDER BY open_time ROWS 29 PRECEDING)
