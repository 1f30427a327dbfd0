-- uses: distinct_requests
WITH ordered AS (
    SELECT *, row_number() OVER in_time AS number, lead(fetched_at) OVER in_time AS next_at,
           count(*) FILTER (NOT failed) OVER in_time AS successes
    FROM distinct_requests
    WINDOW in_time AS (PARTITION BY exchange ORDER BY fetched_at, payload_id)
)
SELECT exchange, arg_min(payload_id, number) AS first_payload_id, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, count(*) AS failures,
       arg_max_null(next_at, number) AS recovered_at
FROM ordered WHERE failed GROUP BY exchange, successes HAVING count(*) >= 3
