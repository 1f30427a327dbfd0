SELECT market_id, base, quote, split_part(base, '.', 1) AS base_root,
       split_part(quote, '.', 1) AS quote_root
FROM markets
