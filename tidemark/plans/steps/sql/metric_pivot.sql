FROM (SELECT asset, time AS date, if(isnan(supply), NULL, supply) AS value FROM asset_metrics
      WHERE asset IN ('orun', 'pegu', 'tazu', 'velk'))
PIVOT (max(value) FOR asset IN ('orun', 'pegu', 'tazu', 'velk'))
