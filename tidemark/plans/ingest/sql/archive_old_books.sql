SELECT market_id, day, place, count(DISTINCT snapshot_ts) AS snapshots, count(*) AS row_count,
       sum(qty)::DECIMAL(38, 0) AS total_qty,
       min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts
FROM (SELECT *, snapshot_ts::DATE AS day,
             if(day > max(day) OVER () - 3
                OR snapshot_ts = max(snapshot_ts) OVER (PARTITION BY market_id, day),
                'live', 'archive') AS place
      FROM books)
GROUP BY ALL
