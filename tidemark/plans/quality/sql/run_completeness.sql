-- uses: collection_passes, market_entries, sound_books, sound_candles
WITH due AS (
    SELECT DISTINCT p.exchange, p.fetched_at AS started_at, ended_at, base, quote
    FROM collection_passes p JOIN market_entries USING (payload_id)
), fetches AS (
    SELECT exchange, base, quote, fetched_at, true AS is_book FROM sound_books
    UNION ALL
    SELECT exchange, base, quote, fetched_at, false FROM sound_candles WHERE period = '24h'
)
SELECT d.exchange, started_at, count(DISTINCT (d.base, d.quote)) AS pairs,
       count(DISTINCT (d.base, d.quote)) FILTER (is_book) AS with_book,
       count(DISTINCT (d.base, d.quote)) FILTER (NOT is_book) AS with_candles,
       with_book = pairs AND with_candles = pairs AS complete
FROM due d LEFT JOIN fetches f
  ON f.exchange = d.exchange AND f.base = d.base AND f.quote = d.quote
 AND fetched_at >= started_at AND fetched_at < coalesce(ended_at, 'infinity')
GROUP BY d.exchange, started_at
