-- uses: best_quotes
WITH days AS (
    SELECT *, unnest(range(date_trunc('day', snapshot_ts), next_ts, INTERVAL 1 DAY)) AS midnight
    FROM best_quotes
), parts AS (
    SELECT *, epoch_us(least(next_ts, midnight + INTERVAL 1 DAY))
              - epoch_us(greatest(snapshot_ts, midnight)) AS length
    FROM days
)
SELECT market_id, midnight::DATE AS day, sum(length)::BIGINT AS covered_us,
       coalesce(sum(length) FILTER (bid < ask), 0)::BIGINT AS quoted_us,
       sum(spread_bps * length) / sum(length) FILTER (bid < ask) AS spread_bps
FROM parts GROUP BY ALL
