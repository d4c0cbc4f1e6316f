-- uses: prediction_outcomes, bars
WITH numbered_bars AS (
    SELECT symbol, open_time AS latest_candle_time, row_number() OVER (PARTITION BY symbol ORDER BY open_time) AS bar
    FROM bars
), last_calls AS (
    SELECT symbol, bar, prediction, if(prediction = 'up', 1, -1) * (next_close / bar_close - 1) AS gain
    FROM prediction_outcomes JOIN numbered_bars USING (symbol, latest_candle_time)
    WHERE bar_close > 0 AND next_close > 0
    QUALIFY generated_at = max(generated_at) OVER (PARTITION BY symbol, latest_candle_time)
), runs AS (
    SELECT *, bar - row_number() OVER (PARTITION BY symbol, prediction ORDER BY bar) AS run FROM last_calls
)
SELECT symbol, count(*) AS n_bars, count(DISTINCT (prediction, run)) AS n_positions, sum(gain) AS gross_return,
    gross_return - 0.002 * n_positions AS net_return, gross_return / (2 * n_positions) AS break_even_fee
FROM runs
GROUP BY symbol
