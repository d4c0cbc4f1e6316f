SELECT symbol, ts, tick_id, if(isfinite(price), price, NULL) AS price, if(isfinite(volume), volume, NULL) AS volume,
    received_at
FROM price_ticks
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at, tick_id) = 1
