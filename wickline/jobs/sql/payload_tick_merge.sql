-- uses: payload_ticks
SELECT symbol, lookback_days, ts, price, volume, payload_id, run_at,
    count(*) OVER tick AS n_payloads,
    count(DISTINCT price) OVER tick > 1 AS was_revised
FROM payload_ticks JOIN chart_payloads USING (payload_id, symbol, lookback_days)
WINDOW tick AS (PARTITION BY symbol, lookback_days, ts)
QUALIFY row_number() OVER (tick ORDER BY run_at DESC, payload_id DESC) = 1
