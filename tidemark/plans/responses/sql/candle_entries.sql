-- Every position of every sound candle response.
-- uses: sound_candles
SELECT payload_id, (generate_subscripts(lists[1], 1) - 1)::INTEGER AS pos,
       exchange, base, quote, period,
       make_timestamptz(unnest(lists[1]) * 1000) AS time_open,
       make_timestamptz(unnest(lists[2]) * 1000) AS time_close,
       unnest(lists[3]) AS base_volume, unnest(lists[4]) AS quote_volume,
       unnest(lists[5]) AS high, unnest(lists[6]) AS low,
       unnest(lists[7]) AS open, unnest(lists[8]) AS close, fetched_at
FROM sound_candles
