WITH members AS (
    SELECT quote_id, member.key AS asset, fetched_at, member.value
    FROM (SELECT *, if(json_valid(body), body, 'null')::JSON AS doc FROM spot_quotes), json_each(doc) member
    WHERE json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY quote_id, member.key ORDER BY member.id DESC) = 1
)
SELECT quote_id, asset, fetched_at,
    try_cast((value -> '$.usd')::VARCHAR AS DOUBLE) AS usd,
    try_cast((value -> '$.usd_24h_change')::VARCHAR AS DOUBLE) AS usd_24h_change
FROM members
WHERE usd IS NOT NULL
