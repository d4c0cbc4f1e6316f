-- uses: clean_ticks
WITH arrivals AS (
    SELECT DISTINCT tick_id,
        CASE WHEN received_at < '2025-06-30 00:00:00+00' THEN 1
             WHEN received_at < '2025-07-01 00:00:00+00' THEN 2
             ELSE 3 END AS delivery
    FROM price_ticks
)
SELECT symbol, time_bucket(INTERVAL 1 HOUR, ts) AS open_time,
    arg_min(price, ts) AS open, max(price) AS high, min(price) AS low, arg_max(price, ts) AS close,
    coalesce(sum(volume), 0) AS volume, count(*) AS n_ticks,
    min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM clean_ticks JOIN arrivals USING (tick_id)
GROUP BY ALL
HAVING count(price) > 0
