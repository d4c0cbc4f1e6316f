WITH messages AS (
    SELECT *, count(*) OVER (PARTITION BY tick_id) AS copies,
        CASE WHEN ts IS NULL THEN 'no_time'
             WHEN tick_id > min(tick_id) OVER (PARTITION BY symbol, ts) THEN 'superseded'
             WHEN isfinite(price) THEN 'good'
             ELSE 'no_price' END AS kind
    FROM price_ticks
    QUALIFY row_number() OVER (PARTITION BY tick_id) = 1
)
SELECT symbol, timezone('UTC', received_at)::DATE AS received_date,
    sum(copies)::BIGINT AS n_rows,
    sum(copies - 1)::BIGINT AS n_redelivered,
    count(*) FILTER (kind = 'no_time') AS n_no_time,
    count(*) FILTER (kind = 'superseded') AS n_superseded,
    count(*) FILTER (kind = 'no_price') AS n_no_price,
    count(*) FILTER (kind = 'good') AS n_good,
    count(*) FILTER (received_at > ts + INTERVAL 15 MINUTE) AS n_late,
    max(floor((epoch_us(received_at) - epoch_us(ts)) / 1000))::BIGINT AS max_delay_ms
FROM messages
GROUP BY ALL
