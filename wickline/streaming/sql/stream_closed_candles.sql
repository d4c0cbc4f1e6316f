WITH accepted AS (
    SELECT symbol, ts, if(isfinite(price), price, NULL) AS price, if(isfinite(volume), volume, NULL) AS volume
    FROM price_ticks
    WHERE received_at BETWEEN ts AND ts + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY tick_id) = 1
)
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, ts) AS open_time,
    arg_min(price, ts) AS open, max(price) AS high, min(price) AS low, arg_max(price, ts) AS close,
    coalesce(sum(volume), 0) AS volume, open_time + INTERVAL 15 MINUTE - INTERVAL 1 MILLISECOND AS close_time,
    count(*) AS n_ticks
FROM accepted
GROUP BY symbol, open_time
HAVING count(price) > 0 AND open_time + INTERVAL 135 MINUTE <= (SELECT max(ts) FROM accepted)
