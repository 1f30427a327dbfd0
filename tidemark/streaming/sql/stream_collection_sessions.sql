-- uses: distinct_requests
WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY exchange ORDER BY fetched_at)
                           + INTERVAL 10 MINUTE AS after_pause
    FROM distinct_requests
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY exchange ORDER BY fetched_at)
              AS burst
    FROM marked
)
SELECT exchange, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS requests,
       count(*) FILTER (failed) AS failures
FROM numbered GROUP BY exchange, burst
