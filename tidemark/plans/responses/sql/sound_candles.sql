-- The candle responses that follow every rule.
-- uses: parsed_payloads
WITH raw AS (
    SELECT *, json_extract(doc, ['$.startStamps', '$.endStamps', '$.matchVolumes', '$.quoteVolumes',
                                 '$.highRates', '$.lowRates', '$.startRates', '$.endRates'])
              AS found
    FROM parsed_payloads WHERE kind = 'candles' AND base IS NOT NULL AND quote IS NOT NULL
), typed AS (
    SELECT *, [[CASE WHEN TRY_CAST(n AS BIGINT)::VARCHAR = n::VARCHAR THEN TRY_CAST(n AS BIGINT) END
                FOR n IN json_extract(items, '$[*]')]
               FOR items IN found IF json_type(items) = 'ARRAY'] AS lists
    FROM raw
)
SELECT payload_id, exchange, base, quote, period, fetched_at, lists
FROM typed
WHERE len([items FOR items IN lists
           IF len(items) = len(lists[1]) AND list_count(items) = len(items)]) = 8
  AND len([ms FOR ms IN lists[1] || lists[2] IF ms NOT BETWEEN 0 AND 9000000000000]) = 0
