-- uses: build_price_panel
WITH v AS (
  SELECT trading_date, company_ticker, max(company_market_cap) AS company_market_cap
  FROM build_price_panel WHERE company_market_cap IS NOT NULL GROUP BY trading_date, company_ticker
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY trading_date ORDER BY company_market_cap DESC, company_ticker) AS INTEGER) AS rank FROM v
)
SELECT trading_date, rank, company_ticker, company_market_cap FROM r WHERE rank <= 3
