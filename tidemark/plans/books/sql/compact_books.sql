WITH contents AS (
    SELECT market_id, snapshot_ts, list_sort(list((side, rate, qty))) AS content
    FROM (SELECT DISTINCT * FROM books) GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY snapshot_ts)
              - row_number() OVER (PARTITION BY market_id, content ORDER BY snapshot_ts) AS run
    FROM contents
)
SELECT market_id, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts, count(*) AS snapshots,
       len(content) AS levels
FROM runs GROUP BY market_id, content, run
