-- uses: bars
WITH stepped AS (
    SELECT *, row_number() OVER w AS bar, lag(close) OVER w AS previous, close - previous AS change,
        greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
), framed AS (
    SELECT *,
        sum(if(change > 0, change, 0)) OVER w AS rises,
        sum(if(change < 0, -change, 0)) OVER w AS falls,
        if(bar >= period_bars, avg(true_range) OVER w, NULL) AS mean_range,
        if(bar >= period_bars, avg(close) OVER w, NULL) AS m,
        CASE WHEN bar < period_bars THEN NULL
             WHEN min(close) OVER w = max(close) OVER w THEN 0
             ELSE stddev_samp(close) OVER w END AS s
    FROM stepped, unnest([7, 14, 20, 21, 200]) periods(period_bars)
    WINDOW w AS (PARTITION BY symbol, period_bars ORDER BY open_time ROWS period_bars - 1 PRECEDING)
)
SELECT symbol, open_time, period_bars, true_range,
    if(bar > period_bars AND falls > 0, 100 * rises / (rises + falls), 50) AS rsi_n,
    mean_range / nullif(close, 0) AS atr_n,
    m + 2 * s AS bb_upper, m - 2 * s AS bb_lower,
    coalesce((close - bb_lower) / nullif(4 * s, 0), 0.5) AS bb_pct_b,
    coalesce(4 * s / nullif(m, 0), 0) AS bb_width
FROM framed
