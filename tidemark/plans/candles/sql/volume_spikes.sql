SELECT market_id, time_open, base_volume,
       quantile_disc(base_volume, 0.5) OVER recent AS usual_volume,
       count(*) OVER recent AS history, base_volume / usual_volume AS ratio
FROM candles
WINDOW recent AS (PARTITION BY market_id ORDER BY epoch_us(time_open)
                  RANGE BETWEEN 30 * 86400000000 PRECEDING AND 1 PRECEDING)
QUALIFY history >= 10 AND usual_volume > 0 AND base_volume > 8 * usual_volume::HUGEINT
