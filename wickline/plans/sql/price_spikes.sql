-- uses: clean_ticks
WITH flanked AS (
    SELECT symbol, ts, tick_id, price, lag(price) OVER series AS previous_price, lead(price) OVER series AS next_price
    FROM clean_ticks
    WHERE price IS NOT NULL
    WINDOW series AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY previous_price > 0 AND next_price > 0
)
SELECT *, price / greatest(previous_price, next_price) AS ratio FROM flanked
WHERE price > 3 * previous_price AND price > 3 * next_price
UNION ALL
SELECT *, price / least(previous_price, next_price) FROM flanked
WHERE 3 * price < previous_price AND 3 * price < next_price
