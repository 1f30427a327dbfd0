-- The order book responses that follow every rule.
-- uses: parsed_payloads
WITH lists AS (
    SELECT *, doc -> '$.orders[*]' AS order_list
    FROM parsed_payloads
    WHERE kind = 'orderbook' AND base IS NOT NULL AND quote IS NOT NULL
      AND json_type(doc, '$.orders') = 'ARRAY'
)
SELECT payload_id, exchange, base, quote, fetched_at, order_list
FROM lists
WHERE len([o FOR o IN order_list IF json_type(o) = 'OBJECT']) = len(order_list)
  AND (len(order_list) = 0 OR list_has_all(json_keys(order_list[1]), ['rate', 'qty', 'side']))
  AND len([n FOR n IN flatten([[(o -> 'rate'), (o -> 'qty'), (o -> 'side')] FOR o IN order_list])
           IF json_type(n) != 'NULL'
              AND TRY_CAST(n AS BIGINT)::VARCHAR IS DISTINCT FROM n::VARCHAR]) = 0
