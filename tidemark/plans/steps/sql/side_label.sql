-- uses: order_entries
SELECT exchange, side_code, side, count(*) AS orders FROM order_entries GROUP BY ALL
