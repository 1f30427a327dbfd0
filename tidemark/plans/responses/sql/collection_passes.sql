-- The configuration that counts at each exchange and instant, with its neighbours in time.
-- uses: sound_configs
SELECT exchange, fetched_at, max(payload_id) AS payload_id,
       lag(max(payload_id)) OVER in_time AS earlier_id, lead(fetched_at) OVER in_time AS ended_at
FROM sound_configs
GROUP BY exchange, fetched_at
WINDOW in_time AS (PARTITION BY exchange ORDER BY fetched_at)
