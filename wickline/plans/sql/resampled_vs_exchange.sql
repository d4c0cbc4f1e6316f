-- uses: bars, clean_ticks
SELECT bars.symbol, open_time, count(*) AS n_ticks,
    arg_min(price, ts) / nullif(open, 0) - 1 AS open_error,
    max(price) / nullif(high, 0) - 1 AS high_error,
    min(price) / nullif(low, 0) - 1 AS low_error,
    arg_max(price, ts) / nullif(close, 0) - 1 AS close_error
FROM bars JOIN clean_ticks ticks ON ticks.symbol = bars.symbol AND ts BETWEEN open_time AND close_time
WHERE price IS NOT NULL
GROUP BY bars.symbol, open_time, open, high, low, close
