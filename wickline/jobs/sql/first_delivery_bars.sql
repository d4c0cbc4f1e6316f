SELECT * REPLACE (
    if(isfinite(volume), volume, NULL) AS volume, if(isfinite(taker_buy_base), taker_buy_base, NULL) AS taker_buy_base
)
FROM candle_feed
WHERE received_at < '2025-06-30 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY candle_id DESC) = 1
    AND isfinite(open + high + low + close)
