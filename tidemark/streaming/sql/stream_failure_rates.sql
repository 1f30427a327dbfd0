-- uses: distinct_requests
SELECT exchange, kind,
       time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(earlier) AS window_start,
       count(*) AS requests, count(*) FILTER (failed) AS failures,
       count(*) FILTER (status IS NULL) AS unanswered, avg(failed::INTEGER) AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM distinct_requests)
GROUP BY ALL
