-- uses: bars
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, open_time, close, row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS bar FROM bars
), averaged AS (
    SELECT *, close AS ema_7, close AS ema_12, close AS ema_21, close AS ema_26, close AS ema_200, 0::DOUBLE AS signal
    FROM numbered
    WHERE bar = 1
    UNION ALL
    SELECT b.*,
        a.ema_7 + (b.close - a.ema_7) * 2 / 8,
        a.ema_12 + (b.close - a.ema_12) * 2 / 13 AS fast,
        a.ema_21 + (b.close - a.ema_21) * 2 / 22,
        a.ema_26 + (b.close - a.ema_26) * 2 / 27 AS slow,
        a.ema_200 + (b.close - a.ema_200) * 2 / 201,
        a.signal + (fast - slow - a.signal) * 2 / 10
    FROM averaged a JOIN numbered b ON b.symbol = a.symbol AND b.bar = a.bar + 1
)
SELECT * FROM averaged
