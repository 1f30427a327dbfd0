SELECT run_id, started_at, (generate_subscripts(pieces, 1) - 1)::INTEGER AS pos,
       unnest(pieces) AS name
FROM (SELECT *, string_split(exchange_list, ',') AS pieces FROM collector_runs)
