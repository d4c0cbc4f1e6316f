-- uses: candle_feed_upsert
SELECT * EXCLUDE (candle_id, n_versions, status) FROM candle_feed_upsert WHERE status != 'missing_price'
