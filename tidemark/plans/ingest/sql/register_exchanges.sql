-- uses: split_exchange_list
WITH newcomers AS (
    SELECT * FROM split_exchange_list ANTI JOIN exchanges USING (name)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY started_at, run_id, pos) = 1
)
SELECT exchange_id, name, false AS is_new FROM exchanges
UNION ALL
SELECT (SELECT coalesce(max(exchange_id), 0) FROM exchanges)
       + row_number() OVER (ORDER BY started_at, run_id, pos), name, true
FROM newcomers
