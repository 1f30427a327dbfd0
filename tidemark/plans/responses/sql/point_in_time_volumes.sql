-- uses: candle_entries, market_entries
WITH newest AS (
    FROM candle_entries WHERE period = '24h'
    QUALIFY row_number() OVER (PARTITION BY exchange, base, quote, time_open
                               ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
), listings AS (
    FROM market_entries
    QUALIFY row_number() OVER (PARTITION BY exchange, base, quote, fetched_at
                               ORDER BY payload_id DESC, pos DESC) = 1
)
SELECT exchange, base, quote, time_open, newest.fetched_at, base_factor, quote_factor,
       base_volume / nullif(base_factor, 0) AS base_vol,
       quote_volume / nullif(quote_factor, 0) AS quote_vol
FROM newest ASOF LEFT JOIN listings USING (exchange, base, quote, fetched_at)
