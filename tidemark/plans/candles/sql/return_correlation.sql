-- uses: daily_returns
WITH placed AS (FROM daily_returns JOIN markets USING (market_id))
SELECT a.market_id AS market_a, b.market_id AS market_b, exchange_id, count(*) AS common_days,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM placed a JOIN placed b USING (exchange_id, day)
WHERE a.market_id < b.market_id
GROUP BY ALL HAVING count(*) >= 30
