-- uses: bars
SELECT symbol, open_time,
    volume / nullif(lag(volume) OVER (PARTITION BY symbol ORDER BY open_time), 0) - 1 AS volume_chg,
    if(count(volume) OVER w = 20 AND min(volume) OVER w < max(volume) OVER w,
       (volume - avg(volume) OVER w) / stddev_samp(volume) OVER w, NULL) AS volume_z_20,
    taker_buy_base / nullif(volume, 0) AS taker_buy_ratio
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY open_time ROWS 19 PRECEDING)
