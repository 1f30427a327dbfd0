-- uses: candle_entries
WITH sent AS (
    SELECT *, [epoch_ms(time_close), base_volume, quote_volume, high, low, open, close] AS content
    FROM candle_entries WHERE period = '24h'
    QUALIFY row_number() OVER (PARTITION BY payload_id, time_open ORDER BY pos DESC) = 1
), compared AS (
    SELECT *, row_number() OVER in_time AS number, content != lag(content) OVER in_time AS changed,
           lag(fetched_at >= time_close) OVER in_time AS was_closed
    FROM sent
    WINDOW in_time AS (PARTITION BY exchange, base, quote, time_open
                       ORDER BY fetched_at, payload_id)
)
SELECT exchange, base, quote, time_open, count(*) AS versions,
       count(*) FILTER (changed) AS changes,
       count(*) FILTER (changed AND was_closed) AS late_changes,
       arg_min(base_volume, number) AS first_volume, arg_max(base_volume, number) AS last_volume,
       max(fetched_at) FILTER (changed) AS last_changed_at
FROM compared GROUP BY ALL
