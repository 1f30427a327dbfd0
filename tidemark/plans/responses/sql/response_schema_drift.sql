-- uses: parsed_payloads
WITH RECURSIVE used AS (
    FROM parsed_payloads WHERE doc IS NOT NULL
), nodes AS (
    SELECT payload_id, '$' AS path, doc AS node FROM used
    UNION ALL
    SELECT payload_id, any_value(n.path || if(json_type(node) = 'ARRAY', '[]', '.' || e.key)),
           arg_max_null(e.value, e.id)
    FROM (SELECT *, row_number() OVER () AS holder FROM nodes
          WHERE json_type(node) IN ('ARRAY', 'OBJECT')) n, json_each(node) e
    GROUP BY payload_id, holder, e.key
), fields AS (
    SELECT exchange, kind, path,
           CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
                WHEN json_type(node) LIKE '%BIGINT'
                     AND TRY_CAST(node::VARCHAR AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN json_type(node) IN ('UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(coalesce(json_type(node), 'NULL')) END AS json_type,
           count(*) AS value_count, count(DISTINCT payload_id) AS payload_count,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM nodes JOIN used USING (payload_id) GROUP BY ALL
)
SELECT exchange, kind, path, json_type, value_count, payload_count, payload_count / total AS share,
       first_seen, last_seen, earliest < first_seen AS appeared, latest > last_seen AS vanished
FROM fields
JOIN (SELECT exchange, kind, count(*) AS total, min(fetched_at) AS earliest,
             max(fetched_at) AS latest FROM used GROUP BY ALL) USING (exchange, kind)
