WITH newest AS (
    SELECT symbol, open_time, candle_id,
        if(isfinite(open), open, NULL) AS open,
        if(isfinite(high), high, NULL) AS high,
        if(isfinite(low), low, NULL) AS low,
        if(isfinite(close), close, NULL) AS close,
        if(isfinite(volume), volume, NULL) AS volume,
        close_time, num_trades,
        if(isfinite(taker_buy_base), taker_buy_base, NULL) AS taker_buy_base,
        if(isfinite(taker_buy_quote), taker_buy_quote, NULL) AS taker_buy_quote,
        count(DISTINCT candle_id) OVER (PARTITION BY symbol, open_time) AS n_versions
    FROM candle_feed
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY candle_id DESC) = 1
)
SELECT *,
    CASE WHEN open + high + low + close IS NULL THEN 'missing_price'
         WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
         WHEN high < open OR high < close OR high < low OR low > open OR low > close THEN 'bad_range'
         WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
         ELSE 'ok' END AS status
FROM newest
