-- uses: ingest_quotes
SELECT company_ticker, trading_date, count(*) AS copies, count(DISTINCT px_last) AS distinct_prices
FROM ingest_quotes GROUP BY company_ticker, trading_date HAVING count(*) > 1
