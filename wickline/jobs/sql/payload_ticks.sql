-- uses: payload_pairs
WITH firsts AS (
    SELECT * FROM payload_pairs QUALIFY row_number() OVER (PARTITION BY payload_id, kind, ms ORDER BY place) = 1
)
SELECT p.payload_id, symbol, lookback_days, make_timestamptz(p.ms * 1000) AS ts, p.value AS price, v.value AS volume
FROM firsts p
JOIN usable_payloads USING (payload_id)
LEFT JOIN firsts v ON v.payload_id = p.payload_id AND v.ms = p.ms AND v.kind = 'volume'
WHERE p.kind = 'price'
