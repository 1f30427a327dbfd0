-- uses: collection_passes, market_entries
WITH later AS (
    SELECT p.exchange, name, base, quote, p.fetched_at AS seen_at
    FROM collection_passes p JOIN market_entries m USING (payload_id)
    WHERE earlier_id IS NOT NULL
), earlier AS (
    SELECT p.exchange, name, base, quote, p.fetched_at AS seen_at
    FROM collection_passes p JOIN market_entries m ON m.payload_id = p.earlier_id
)
SELECT *, 'listed' AS event FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'delisted' FROM (FROM earlier EXCEPT FROM later)
