WITH checked AS (
    SELECT DISTINCT row_id, batch_id, [name FOR name IN [
        if(market_id IS NULL, 'market_id', NULL), if(time_open IS NULL, 'time_open', NULL),
        if(time_close IS NULL, 'time_close', NULL), if(base_volume IS NULL, 'base_volume', NULL),
        if(quote_volume IS NULL, 'quote_volume', NULL), if(high IS NULL, 'high', NULL),
        if(low IS NULL, 'low', NULL), if(open IS NULL, 'open', NULL),
        if(close IS NULL, 'close', NULL), if(fetched_at IS NULL, 'fetched_at', NULL)
    ] IF name IS NOT NULL] AS lacking
    FROM staged_candles
)
SELECT batch_id, count(*) AS row_count, count(*) FILTER (len(lacking) > 0) AS bad_rows,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(lacking)))), ','), '')
           AS null_columns,
       max(len(lacking)) = 0 AS replace_allowed
FROM checked GROUP BY batch_id
