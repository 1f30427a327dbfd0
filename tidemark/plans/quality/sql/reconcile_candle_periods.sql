-- uses: candle_entries
WITH newest AS (
    FROM candle_entries
    QUALIFY row_number() OVER (PARTITION BY exchange, base, quote, period, time_open
                               ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
)
SELECT exchange, base, quote, d.time_open, count(*) AS hours, d.base_volume AS daily_volume,
       sum(h.base_volume)::DECIMAL(38, 0) AS hourly_volume,
       sum(h.base_volume) = d.base_volume AS volume_matches,
       max(h.high) = d.high AND min(h.low) = d.low AS range_matches
FROM newest d JOIN newest h USING (exchange, base, quote)
WHERE d.period = '24h' AND h.period = '1h'
  AND d.time_open <= h.time_open AND h.time_open < d.time_close
GROUP BY exchange, base, quote, d.time_open, d.base_volume, d.high, d.low
