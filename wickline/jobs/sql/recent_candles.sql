-- uses: bars, effective_settings
WITH kept AS (
    SELECT bars.*
    FROM bars JOIN effective_settings USING (symbol)
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 50
        AND row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) <= total_candles
)
SELECT symbol, open_time, row_number() OVER (PARTITION BY symbol ORDER BY open_time) - 1 AS bar_index,
    * EXCLUDE (symbol, open_time)
FROM kept
