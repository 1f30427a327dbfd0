-- uses: listed_markets, assign_ids
WITH stored AS (FROM markets UNION ALL FROM assign_ids),
listed AS (FROM listed_markets JOIN stored USING (exchange_id, name, base, quote)),
versions AS (
    SELECT market_id, epoch_len, lot_size, parcel_size, rate_step, base_factor, quote_factor,
           fetched_at AS last_updated, payload_id, pos
    FROM listed
    UNION ALL BY NAME
    FROM market_config SEMI JOIN listed USING (market_id)
)
SELECT * EXCLUDE (payload_id, pos) FROM stored JOIN versions USING (market_id)
QUALIFY row_number() OVER (PARTITION BY market_id
                           ORDER BY last_updated DESC, payload_id DESC NULLS LAST, pos DESC) = 1
