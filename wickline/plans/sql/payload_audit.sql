-- uses: payload_pairs
WITH marked AS (
    SELECT *, ms < lag(ms) OVER (PARTITION BY payload_id, kind ORDER BY place) AS steps_back,
        count(DISTINCT kind) OVER (PARTITION BY payload_id, ms) = 1 AS unmatched
    FROM payload_pairs
), counted AS (
    SELECT payload_id,
        count(*) FILTER (kind = 'price') AS n_prices,
        count(*) FILTER (kind = 'volume') AS n_volumes,
        n_prices - count(DISTINCT ms) FILTER (kind = 'price') AS repeated_times,
        count(*) FILTER (kind = 'price' AND value IS NULL) AS null_prices,
        count(DISTINCT ms) FILTER (kind = 'price' AND unmatched) AS missing_volumes,
        count(DISTINCT ms) FILTER (kind = 'volume' AND unmatched) AS orphan_volumes,
        count(*) FILTER (kind = 'price' AND steps_back) = 0 AS is_sorted
    FROM usable_payloads LEFT JOIN marked USING (payload_id)
    GROUP BY payload_id
)
SELECT payload_id, symbol,
    CASE WHEN http_status IS NULL THEN 'no_response'
         WHEN http_status != 200 THEN 'http_error'
         WHEN n_prices IS NULL THEN 'bad_body'
         WHEN n_prices = 0 THEN 'empty'
         ELSE 'ok' END AS status,
    counted.* EXCLUDE (payload_id)
FROM chart_payloads LEFT JOIN counted USING (payload_id)
