-- Every market of every sound configuration, with its two assets looked up.
-- uses: sound_configs, asset_entries
SELECT e.payload_id, (e.place - 1)::INTEGER AS pos, b.exchange, b.fetched_at, m ->> 'name' AS name,
       b.symbol AS base, q.symbol AS quote, b.factor AS base_factor, q.factor AS quote_factor,
       (m ->> 'epochlen')::BIGINT AS epoch_len, (m ->> 'lotsize')::BIGINT AS lot_size,
       (m ->> 'parcelSize')::BIGINT AS parcel_size, (m ->> 'ratestep')::BIGINT AS rate_step,
       b.asset_id AS base_id, q.asset_id AS quote_id
FROM (SELECT payload_id, unnest(market_list) AS m, generate_subscripts(market_list, 1) AS place
      FROM sound_configs) e
JOIN asset_entries b ON b.payload_id = e.payload_id AND b.asset_id = (m ->> 'base')::BIGINT
JOIN asset_entries q ON q.payload_id = e.payload_id AND q.asset_id = (m ->> 'quote')::BIGINT
