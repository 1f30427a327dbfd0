-- Every order of every sound book.
-- uses: sound_books
SELECT payload_id, (place - 1)::INTEGER AS pos, exchange, base, quote, fetched_at,
       (o ->> 'rate')::BIGINT AS rate, (o ->> 'qty')::BIGINT AS qty,
       CASE WHEN (o ->> 'side') = '1' THEN 'buy' ELSE 'sell' END AS side,
       (o ->> 'side')::BIGINT AS side_code
FROM (SELECT * EXCLUDE (order_list), unnest(order_list) AS o,
             generate_subscripts(order_list, 1) AS place
      FROM sound_books)
