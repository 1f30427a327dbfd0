-- uses: parsed_payloads
WITH bodies AS (
    SELECT payload_id, kind, coalesce((doc -> '$[0]'), doc) AS top
    FROM parsed_payloads
    WHERE kind IN ('config', 'orderbook', 'candles') AND json_type(doc) != 'NULL'
), firsts AS (
    SELECT *, coalesce((top -> '$.markets[0]'), (top -> '$.markets'), '{}') AS market,
              coalesce((top -> '$.assets[0]'), (top -> '$.assets'), '{}') AS asset,
              coalesce((top -> '$.orders[0]'), (top -> '$.orders'), '{}') AS entry
    FROM bodies
)
SELECT payload_id, kind,
       CASE kind
           WHEN 'config' THEN CASE
               WHEN NOT json_exists(top, '$.assets') THEN 'assets'
               WHEN NOT json_exists(top, '$.markets') THEN 'markets'
               WHEN NOT json_exists(market, '$.quote') THEN 'quote'
               WHEN NOT json_exists(market, '$.base') THEN 'base'
               WHEN NOT json_exists(asset, '$.unitinfo.conventional.conversionFactor')
                   THEN 'conversionFactor' END
           WHEN 'orderbook' THEN CASE
               WHEN NOT json_exists(top, '$.orders') THEN 'orders'
               WHEN entry::VARCHAR = '[]' THEN NULL
               WHEN NOT json_exists(entry, '$.rate') THEN 'rate'
               WHEN NOT json_exists(entry, '$.qty') THEN 'qty'
               WHEN NOT json_exists(entry, '$.side') THEN 'side' END
           ELSE CASE
               WHEN NOT json_exists(top, '$.startStamps') THEN 'startStamps'
               WHEN NOT json_exists(top, '$.endStamps') THEN 'endStamps' END
       END || ' key not found' AS reason
FROM firsts
