-- uses: price_levels
WITH queue AS (
    SELECT *, 25 * lot_size::DECIMAL(38, 0) AS size, row_number() OVER outwards AS place,
           least(qty, size - (sum(qty) OVER outwards - qty)) AS taken
    FROM price_levels JOIN market_config USING (market_id) WHERE lot_size > 0
    WINDOW outwards AS (PARTITION BY market_id, snapshot_ts, side
                        ORDER BY if(side = 'buy', -rate, rate))
)
SELECT market_id, snapshot_ts, side, sum(taken) AS filled_qty, sum(taken) = max(size) AS complete,
       arg_min(rate, place) AS best_rate, arg_max(rate, place) AS worst_rate,
       sum(taken::DOUBLE * rate) / sum(taken) AS avg_rate, avg_rate / best_rate AS cost_ratio
FROM queue WHERE taken > 0 GROUP BY market_id, snapshot_ts, side
