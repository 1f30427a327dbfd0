SELECT market_id, snapshot_ts::DATE AS day, count(*) AS row_count,
       count(*) - count(DISTINCT b) AS repeats,
       count(DISTINCT b) FILTER (rate <= 0 OR qty <= 0) AS not_positive,
       if(max(rate_step) > 0, count(DISTINCT b) FILTER (rate % nullif(rate_step, 0) != 0), NULL)
           AS off_step,
       if(max(lot_size) > 0, count(DISTINCT b) FILTER (qty % nullif(lot_size, 0) != 0), NULL)
           AS off_lot
FROM books b LEFT JOIN market_config USING (market_id) GROUP BY market_id, day
