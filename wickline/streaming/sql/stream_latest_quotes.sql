-- uses: spot_quote_scan
SELECT asset, quote_id, fetched_at, usd, usd_24h_change, count(*) OVER (PARTITION BY asset) AS n_quotes
FROM spot_quote_scan
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY fetched_at DESC, quote_id DESC) = 1
