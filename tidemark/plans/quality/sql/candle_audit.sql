WITH checked AS (
    SELECT market_id, time_open,
           NOT (open BETWEEN low AND high AND close BETWEEN low AND high) AS "range",
           base_volume < 0 OR quote_volume < 0 OR (base_volume = 0) != (quote_volume = 0) AS volume,
           time_close <= time_open AS "interval",
           CASE WHEN base_volume > 0 AND quote_volume > 0 THEN
                quote_volume::HUGEINT * 10000000000 // base_volume < 99 * low::HUGEINT
                OR (quote_volume::HUGEINT * 10000000000 - 1) // base_volume >= 101 * high::HUGEINT
           END AS average,
           time_open < lag(time_close) OVER in_time AS overlap,
           time_open > lag(time_close) OVER in_time AS gap
    FROM candles WINDOW in_time AS (PARTITION BY market_id ORDER BY time_open)
)
SELECT market_id, time_open, problem
FROM checked UNPIVOT (found FOR problem IN ("range", volume, "interval", average, overlap, gap))
WHERE found
