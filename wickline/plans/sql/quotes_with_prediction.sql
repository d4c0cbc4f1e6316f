-- uses: spot_quote_scan, prediction_record_scan
SELECT quote_id, w.symbol, fetched_at, usd, record_id, generated_at, prediction,
    floor((epoch_us(fetched_at) - epoch_us(generated_at)) / 1000000)::BIGINT AS age_seconds,
    usd / nullif(latest_close_price, 0) - 1 AS price_move
FROM spot_quote_scan JOIN watchlist w USING (asset)
LEFT JOIN prediction_record_scan r ON r.symbol = w.symbol AND published_at <= fetched_at
QUALIFY row_number() OVER (PARTITION BY quote_id, w.symbol ORDER BY generated_at DESC, record_id DESC) = 1
