SELECT market_id, time_open AS startStamps, time_close AS endStamps, base_volume AS matchVolumes,
       quote_volume AS quoteVolumes, high AS highRates, low AS lowRates, open AS startRates,
       close AS endRates
FROM candles
