SELECT symbol, ts, tick_id,
    if(isfinite(price), price, NULL) AS price,
    if(isfinite(volume), volume, NULL) AS volume,
    count(DISTINCT tick_id) OVER (PARTITION BY symbol, ts) AS n_versions,
    dense_rank() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS tick_index
FROM price_ticks
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY tick_id) = 1
