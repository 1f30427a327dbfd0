-- uses: order_entries
SELECT payload_id, rate, arg_min(side, pos) AS side, coalesce(sum(qty), 0)::DECIMAL(38, 0) AS qty
FROM order_entries WHERE rate IS NOT NULL GROUP BY ALL
