-- uses: usable_payloads
WITH pairs AS (
    SELECT payload_id, 'price' AS kind, unnest(prices) AS pair, generate_subscripts(prices, 1) AS place
    FROM usable_payloads
    UNION ALL
    SELECT payload_id, 'volume', unnest(volumes), generate_subscripts(volumes, 1) FROM usable_payloads
)
SELECT payload_id, kind, place, (pair ->> 0)::BIGINT AS ms, (pair ->> 1)::DOUBLE AS value FROM pairs
