-- uses: hourly_offers
WITH trades AS (
    SELECT exchange_id, hour, source, target, max(multiplier) AS multiplier
    FROM (SELECT *, base AS source, quote AS target, bid / 1e8 AS multiplier FROM hourly_offers
          UNION ALL
          SELECT *, quote, base, 1e8 / ask FROM hourly_offers)
    WHERE source != target GROUP BY ALL
)
SELECT exchange_id, hour, a.source AS symbol_a, b.source AS symbol_b, c.source AS symbol_c,
       a.multiplier * b.multiplier * c.multiplier AS gain
FROM trades a JOIN trades b USING (exchange_id, hour) JOIN trades c USING (exchange_id, hour)
WHERE a.target = b.source AND b.target = c.source AND c.target = a.source
  AND a.source < b.source AND a.source < c.source AND gain > 1.001
