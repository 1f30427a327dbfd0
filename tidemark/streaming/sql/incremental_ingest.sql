-- uses: market_entries, sound_books, book_levels, candle_entries
WITH listed AS (
    SELECT exchange, base, quote, count(DISTINCT name) AS market_names,
           arg_max(lot_size, (fetched_at, payload_id, pos)) AS lot_size
    FROM market_entries GROUP BY ALL
), captured AS (
    SELECT exchange, base, quote, count(DISTINCT payload_id) AS snapshots, count(*) AS levels
    FROM (SELECT exchange, base, quote, fetched_at, min(payload_id) AS payload_id
          FROM sound_books GROUP BY ALL)
    JOIN book_levels USING (payload_id) GROUP BY ALL
), traded AS (
    SELECT exchange, base, quote, count(*) AS candle_count, sum(base_volume) AS base_volume
    FROM (SELECT exchange, base, quote, time_open,
                 arg_max(base_volume, (fetched_at, payload_id, pos)) AS base_volume
          FROM candle_entries WHERE period = '24h' GROUP BY ALL)
    GROUP BY ALL
)
SELECT listed.*, coalesce(snapshots, 0) AS snapshots, coalesce(levels, 0) AS levels,
       coalesce(candle_count, 0) AS candle_count,
       coalesce(base_volume, 0)::DECIMAL(38, 0) AS base_volume
FROM listed
LEFT JOIN captured USING (exchange, base, quote) LEFT JOIN traded USING (exchange, base, quote)
