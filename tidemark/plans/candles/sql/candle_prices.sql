WITH scaled AS (
    SELECT *, CASE WHEN base_factor > 0 AND quote_factor > 0
                   THEN base_factor / quote_factor END AS scale
    FROM candles LEFT JOIN market_config USING (market_id)
)
SELECT market_id, time_open,
       if(open > 0, open / 1e8 * scale, NULL) AS open_price,
       if(high > 0, high / 1e8 * scale, NULL) AS high_price,
       if(low > 0, low / 1e8 * scale, NULL) AS low_price,
       if(close > 0, close / 1e8 * scale, NULL) AS close_price,
       if(base_volume > 0 AND quote_volume > 0, quote_volume / base_volume * scale, NULL) AS vwap
FROM scaled
