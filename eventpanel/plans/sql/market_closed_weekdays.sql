-- uses: ingest_index_quotes
WITH present AS (
  SELECT DISTINCT country, trading_date FROM ingest_index_quotes WHERE country IS NOT NULL
), span AS (
  SELECT country, min(trading_date) AS a, max(trading_date) AS b FROM present GROUP BY country
), days AS (
  SELECT country, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT country, day FROM days d
WHERE isodow(day) <= 5
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.country = d.country AND p.trading_date = d.day)
