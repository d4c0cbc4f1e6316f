-- uses: period_indicators
SELECT symbol, open_time, bb_upper, bb_lower, bb_pct_b, bb_width FROM period_indicators WHERE period_bars = 20
