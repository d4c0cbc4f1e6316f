-- uses: bars
WITH placed AS (
    SELECT *, time_bucket(to_minutes(candle_minutes), open_time) AS bucket
    FROM bars, unnest([240, 1440]) widths(candle_minutes)
    WHERE time_bucket(to_minutes(candle_minutes), close_time) = bucket
)
SELECT symbol, candle_minutes, bucket AS open_time,
    arg_min(open, placed.open_time) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, placed.open_time) AS close, coalesce(sum(volume), 0) AS volume,
    bucket + to_minutes(candle_minutes) - INTERVAL 1 MILLISECOND AS close_time,
    coalesce(sum(num_trades), 0)::BIGINT AS num_trades,
    coalesce(sum(taker_buy_base), 0) AS taker_buy_base, coalesce(sum(taker_buy_quote), 0) AS taker_buy_quote,
    count(*) AS n_bars
FROM placed
GROUP BY symbol, candle_minutes, bucket
