-- uses: bars
WITH pairs AS (
    SELECT symbol, open_time, close_time + INTERVAL 1 MILLISECOND AS gap_start, lead(open_time) OVER w AS gap_end,
        lead(open) OVER w / nullif(close, 0) - 1 AS price_jump
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
)
SELECT symbol, open_time, gap_start, gap_end,
    if(gap_start > open_time,
       (epoch_us(gap_end) - epoch_us(gap_start)) // (epoch_us(gap_start) - epoch_us(open_time)), NULL) AS missing_bars,
    price_jump
FROM pairs
WHERE gap_end > gap_start
