-- uses: series_settings
SELECT * FROM series_settings
UNION ALL
SELECT symbol, 15, true, 6000, 400
FROM (SELECT symbol FROM price_ticks UNION SELECT symbol FROM chart_payloads UNION SELECT symbol FROM candle_feed)
WHERE symbol NOT IN (SELECT symbol FROM series_settings)
