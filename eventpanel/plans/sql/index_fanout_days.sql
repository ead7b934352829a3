-- uses: ingest_index_quotes
SELECT country, trading_date, count(*) AS index_rows, count(DISTINCT index_name) AS indices
FROM ingest_index_quotes WHERE country IS NOT NULL
GROUP BY country, trading_date HAVING count(*) >= 2
