-- uses: period_indicators
SELECT symbol, open_time, rsi_n AS rsi_14 FROM period_indicators WHERE period_bars = 14
