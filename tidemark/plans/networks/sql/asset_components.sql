WITH RECURSIVE links AS (
    SELECT DISTINCT exchange_id, date_trunc('month', time_open)::DATE AS month,
           unnest([base, quote]) AS source, unnest([quote, base]) AS target
    FROM candles JOIN markets USING (market_id) WHERE base_volume > 0
), reach AS (
    SELECT exchange_id, month, source AS symbol, source FROM links
    UNION
    SELECT exchange_id, month, symbol, target
    FROM reach JOIN links USING (exchange_id, month, source)
)
SELECT exchange_id, month, symbol, min(source) AS component, count(*) AS component_size
FROM reach GROUP BY ALL
