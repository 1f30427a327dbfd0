-- Every asset of every sound configuration.
-- uses: sound_configs
SELECT payload_id, exchange, fetched_at, (a ->> 'id')::BIGINT AS asset_id, a ->> 'symbol' AS symbol,
       (a ->> '$.unitinfo.conventional.conversionFactor')::BIGINT AS factor
FROM (SELECT payload_id, exchange, fetched_at, unnest(asset_list) AS a FROM sound_configs)
