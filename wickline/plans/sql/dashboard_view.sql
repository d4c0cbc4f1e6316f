-- uses: latest_predictions, stream_latest_quotes
SELECT symbol,
    if(usd != 0, '$' || rtrim(rtrim(format('{:,.3f}', round(usd::VARCHAR::DECIMAL(38, 18), 3)::DOUBLE), '0'), '.'),
       'loading...') AS price_text,
    if(usd_24h_change < 0, '-', '+') || round(abs(usd_24h_change)::VARCHAR::DECIMAL(38, 18), 2) || '% (24h)'
        AS change_text,
    upper(prediction) AS direction_text,
    coalesce(prediction = 'up', false) AS is_up,
    confidence_pct,
    round(probability_up::VARCHAR::DECIMAL(28, 18) * 100, 1) || '%' AS probability_text,
    round(walk_forward_accuracy::VARCHAR::DECIMAL(28, 18) * 100, 1) || '%' AS accuracy_text,
    "interval",
    strftime(timezone('UTC', generated_at), '%Y-%m-%d %H:%M:%S') AS updated_text,
    disclaimer
FROM latest_predictions LEFT JOIN watchlist USING (symbol) LEFT JOIN stream_latest_quotes USING (asset)
