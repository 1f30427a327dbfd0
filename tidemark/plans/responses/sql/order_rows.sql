-- uses: order_entries
SELECT * EXCLUDE (side_code) FROM order_entries
