WITH split AS (
    SELECT *,
        [trim(field, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) FOR field IN split(line, ',')] AS f
    FROM candle_lines
), judged AS (
    SELECT line_id, symbol,
        CASE WHEN line IS NULL OR f = [''] THEN 'blank'
             WHEN f[1] = 'open_time' THEN 'header'
             WHEN len(f) = 10
                AND list_bool_and([
                    regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?[+-]\d\d:\d\d')
                        AND try_cast(t AS TIMESTAMPTZ) IS NOT NULL
                    FOR t IN [f[1], f[7]]])
                AND list_bool_and([
                    regexp_full_match(n, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR n IN f[2:6] || f[9:10]])
                AND (f[8] IN ('', 'NaN') OR (regexp_full_match(f[8], '\d+') AND try_cast(f[8] AS BIGINT) IS NOT NULL))
                THEN 'ok'
             ELSE 'bad' END AS status,
        if(status = 'ok', [nullif(nullif(field, ''), 'NaN') FOR field IN f], NULL) AS v
    FROM split
)
SELECT line_id, symbol, status, v[1]::TIMESTAMPTZ AS open_time, v[2]::DOUBLE AS open, v[3]::DOUBLE AS high,
    v[4]::DOUBLE AS low, v[5]::DOUBLE AS close, v[6]::DOUBLE AS volume, v[7]::TIMESTAMPTZ AS close_time,
    v[8]::BIGINT AS num_trades, v[9]::DOUBLE AS taker_buy_base, v[10]::DOUBLE AS taker_buy_quote
FROM judged
