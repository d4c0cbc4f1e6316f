-- uses: bars
WITH steps AS (
    SELECT symbol, open_time,
        (epoch_us(open_time) - epoch_us(lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time)))
            // 60000000 AS step
    FROM bars
), usual AS (
    SELECT symbol, step AS usual_minutes
    FROM steps
    WHERE step IS NOT NULL
    GROUP BY symbol, step
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, step) = 1
)
SELECT symbol, count(*) AS n_bars, min(open_time) AS first_open_time, max(open_time) AS last_open_time,
    coalesce(arg_min(step, open_time), 15) AS interval_minutes, usual_minutes,
    CASE WHEN n_bars < 50 THEN 'too_short' WHEN n_bars < 400 THEN 'thin' ELSE 'enough' END AS status
FROM steps LEFT JOIN usual USING (symbol)
GROUP BY symbol, usual_minutes
