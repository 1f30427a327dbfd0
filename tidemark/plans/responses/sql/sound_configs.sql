-- The configuration responses that follow every rule.
-- uses: parsed_payloads
WITH lists AS (
    SELECT *, doc -> '$.assets[*]' AS asset_list, doc -> '$.markets[*]' AS market_list
    FROM parsed_payloads WHERE kind = 'config'
), parts AS (
    SELECT *,
           [(a -> 'id')::VARCHAR FOR a IN asset_list] AS ids,
           flatten([[(m -> 'base')::VARCHAR, (m -> 'quote')::VARCHAR]
                    FOR m IN market_list]) AS used,
           [(a -> 'symbol') FOR a IN asset_list] || [(m -> 'name') FOR m IN market_list] AS texts,
           flatten([[(a -> 'id'), (a -> '$.unitinfo.conventional.conversionFactor')]
                    FOR a IN asset_list])
           || flatten([[(m -> 'base'), (m -> 'quote'), (m -> 'epochlen'), (m -> 'lotsize'),
                        (m -> 'parcelSize'), (m -> 'ratestep')] FOR m IN market_list]) AS numbers
    FROM lists WHERE len(asset_list) > 0 AND len(market_list) > 0
)
SELECT payload_id, exchange, fetched_at, asset_list, market_list
FROM parts
WHERE len([t FOR t IN texts IF json_type(t) = 'VARCHAR']) = len(texts)
  AND len([n FOR n IN numbers IF TRY_CAST(n AS BIGINT)::VARCHAR = n::VARCHAR]) = len(numbers)
  AND list_unique(ids) = len(ids)
  AND list_has_all(ids, used)
