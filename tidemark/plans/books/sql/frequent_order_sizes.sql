-- uses: order_entries
SELECT base, quote, qty, count(*) AS order_count,
       (sum(count(*)) OVER (PARTITION BY base, quote))::BIGINT AS pair_orders
FROM order_entries WHERE qty > 0 GROUP BY base, quote, qty
QUALIFY order_count * 20 >= pair_orders
