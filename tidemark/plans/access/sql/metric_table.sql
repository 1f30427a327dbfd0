-- uses: metric_scan
FROM metric_scan PIVOT (max(value) FOR asset IN ('orun', 'pegu', 'tazu', 'velk'))
