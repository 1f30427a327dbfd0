WITH stored AS (
    SELECT 'exchanges' AS table_name, to_json(t) AS fields FROM exchanges t
    UNION ALL SELECT 'markets', to_json(t) FROM markets t
    UNION ALL SELECT 'market_config', to_json(t) FROM market_config t
    UNION ALL SELECT 'books', to_json(t) FROM books t
    UNION ALL SELECT 'candles', to_json(t) FROM candles t
), counted AS (
    SELECT table_name, key AS column_name, type, value ->> '$' AS written, count(*) AS n
    FROM stored, json_each(fields) GROUP BY ALL
), spelled AS (
    SELECT *, if(regexp_matches(column_name, '^time_|_ts$|_at$|_updated$'),
                 strftime(written::TIMESTAMPTZ, '%Y-%m-%d %H:%M:%S.%f'), written) AS text,
           if(type = 'VARCHAR', 0, written::BIGINT) AS number
    FROM counted
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(text IS NULL, n, 0))::BIGINT AS null_count, count(text) AS distinct_count,
       arg_min(text, (number, text)) AS min_value, arg_max(text, (number, text)) AS max_value,
       arg_min(text, (-n, number, text)) AS top_value, max(if(text IS NULL, 0, n)) AS top_count
FROM spelled GROUP BY ALL
