WITH digits AS (
    SELECT *, right(requested_interval, 1) AS unit, trim(left(requested_interval, -1), ' ') AS amount FROM watchlist
)
SELECT symbol,
    CASE WHEN unit IS NULL OR unit NOT IN ('m', 'h') THEN 15
         WHEN regexp_full_match(amount, '[0-9]{1,4}') THEN nullif(amount::INT, 0) * if(unit = 'h', 60, 1)
    END AS requested_minutes,
    requested_minutes IS NOT NULL AS is_valid,
    if(total_candles > 0, total_candles, 6000) AS total_candles,
    if(min_required > 0, min_required, 400) AS min_required
FROM digits
