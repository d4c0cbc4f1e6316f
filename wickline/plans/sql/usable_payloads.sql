WITH documents AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM chart_payloads WHERE http_status = 200 AND json_valid(body)
), lists AS (
    SELECT *, json_extract(doc, '$.prices[*]') AS prices, json_extract(doc, '$.total_volumes[*]') AS volumes
    FROM documents
    WHERE json_type(doc) = 'OBJECT'
        AND coalesce(json_type(doc, '$.prices'), 'NULL') IN ('ARRAY', 'NULL')
        AND coalesce(json_type(doc, '$.total_volumes'), 'NULL') IN ('ARRAY', 'NULL')
)
SELECT payload_id, symbol, lookback_days, prices, volumes
FROM lists
WHERE len([pair FOR pair IN prices || volumes IF NOT regexp_full_match(pair, '\[-?\d+,([-+.\deE]+|null)\]')]) = 0
