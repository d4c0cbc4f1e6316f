-- uses: bars
SELECT symbol, open_time,
    (close - open) / nullif(open, 0) AS body_pct,
    (high - greatest(open, close)) / nullif(close, 0) AS upper_wick,
    (least(open, close) - low) / nullif(close, 0) AS lower_wick,
    (high - low) / nullif(close, 0) AS high_low_range
FROM bars
