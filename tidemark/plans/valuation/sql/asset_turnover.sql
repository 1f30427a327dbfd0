-- uses: scaled_candles
WITH legs AS (
    SELECT base_root AS asset, time_open, market_id, base_vol, 0 AS quote_vol
    FROM scaled_candles WHERE base_volume > 0 AND base_factor > 0
    UNION ALL
    SELECT quote_root, time_open, market_id, 0, quote_vol
    FROM scaled_candles WHERE quote_volume > 0 AND quote_factor > 0
), daily AS (
    SELECT asset, time_open::DATE AS day, sum(base_vol) AS as_base, sum(quote_vol) AS as_quote,
           count(DISTINCT market_id) AS market_count
    FROM legs GROUP BY ALL
)
SELECT *, (SELECT sum(as_base + as_quote) FROM daily
           WHERE asset = d.asset AND day BETWEEN d.day - 6 AND d.day) AS trailing_7d
FROM daily d
