-- uses: quote_rows
WITH d AS (
  SELECT company_ticker, trading_date, count(*) AS n, list_sort(list_distinct(list(px_last))) AS prices
  FROM quote_rows WHERE feed = 'domestic' GROUP BY company_ticker, trading_date
), f AS (
  SELECT company_ticker, trading_date, count(*) AS n, list_sort(list_distinct(list(px_last))) AS prices
  FROM quote_rows WHERE feed = 'foreign' GROUP BY company_ticker, trading_date
)
SELECT d.company_ticker, d.trading_date, d.n AS domestic_rows, f.n AS foreign_rows,
       d.prices = f.prices AS prices_agree
FROM d JOIN f ON d.company_ticker = f.company_ticker AND d.trading_date = f.trading_date
