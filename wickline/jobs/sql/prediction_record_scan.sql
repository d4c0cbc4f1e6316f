WITH members AS (
    SELECT record_id, member.key, member.value,
        if(member.type = 'VARCHAR', member.value ->> '$', NULL) AS text,
        try_cast(member.value::VARCHAR AS DOUBLE) AS number,
        if(regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
           try_cast(text AS TIMESTAMPTZ), NULL) AS instant,
        if(member.type IN ('BIGINT', 'UBIGINT'), try_cast(member.value AS BIGINT), NULL) AS whole,
        if(regexp_full_match(member.value, '\[(([-+.\deE]+|null),?)*\]'), try_cast(member.value AS DOUBLE[]), NULL)
            AS numbers
    FROM (SELECT *, if(json_valid(body), body, 'null')::JSON AS doc FROM prediction_records), json_each(doc) member
    WHERE json_type(doc) = 'OBJECT'
), records AS (
    SELECT record_id,
        max(instant) FILTER (key = 'generated_at') AS generated_at,
        max(text) FILTER (key = 'symbol') AS symbol,
        max(text) FILTER (key = 'interval') AS "interval",
        max(text) FILTER (key = 'data_source') AS data_source,
        max(instant) FILTER (key = 'latest_candle_time') AS latest_candle_time,
        max(number) FILTER (key = 'latest_close_price') AS latest_close_price,
        max(text) FILTER (key = 'prediction') AS prediction,
        max(number) FILTER (key = 'probability_up') AS probability_up,
        max(number) FILTER (key = 'confidence_pct') AS confidence_pct,
        max(text) FILTER (key = 'model_type') AS model_type,
        max(number) FILTER (key = 'walk_forward_accuracy') AS walk_forward_accuracy,
        max(numbers) FILTER (key = 'walk_forward_folds') AS walk_forward_folds,
        max(whole) FILTER (key = 'rows_used') AS rows_used,
        max(text) FILTER (key = 'disclaimer') AS disclaimer
    FROM members
    GROUP BY record_id
    HAVING symbol IS NOT NULL AND generated_at IS NOT NULL
)
SELECT record_id, published_at, symbol IS NOT NULL AS is_valid, records.* EXCLUDE (record_id)
FROM prediction_records LEFT JOIN records USING (record_id)
