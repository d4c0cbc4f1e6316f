-- uses: period_indicators
SELECT symbol, open_time, true_range, atr_n AS atr_14 FROM period_indicators WHERE period_bars = 14
