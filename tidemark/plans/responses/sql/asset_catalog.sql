-- uses: asset_entries
SELECT exchange, asset_id, symbol, split_part(symbol, '.', 1) AS root, factor, fetched_at
FROM asset_entries
QUALIFY rank() OVER (PARTITION BY exchange ORDER BY fetched_at DESC, payload_id DESC) = 1
