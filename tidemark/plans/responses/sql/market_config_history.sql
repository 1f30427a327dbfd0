-- uses: market_entries
WITH sightings AS (
    SELECT *, [epoch_len, lot_size, parcel_size, rate_step, base_factor, quote_factor] AS rules
    FROM market_entries
    QUALIFY row_number() OVER (PARTITION BY exchange, name, base, quote, fetched_at
                               ORDER BY payload_id DESC, pos DESC) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY rules IS DISTINCT FROM
            lag(rules) OVER (PARTITION BY exchange, name, base, quote ORDER BY fetched_at)
)
SELECT exchange, name, base, quote, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY exchange, name, base, quote ORDER BY fetched_at)
           AS valid_to,
       epoch_len, lot_size, parcel_size, rate_step, base_factor, quote_factor
FROM changes
