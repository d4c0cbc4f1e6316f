-- uses: attempt_candles
SELECT *,
    if(candle_minutes IS NOT NULL AND payload_id IN (SELECT payload_id FROM usable_payloads),
       (SELECT count(*) FROM attempt_candles c WHERE c.symbol = a.symbol AND c.attempt = a.attempt), NULL) AS n_candles
FROM attempt_responses a
