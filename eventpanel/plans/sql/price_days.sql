-- uses: build_price_panel
-- Ticker-days with exactly one distinct non-null price.
SELECT company_ticker, trading_date, max(company_price) AS price
FROM build_price_panel WHERE company_price IS NOT NULL
GROUP BY company_ticker, trading_date HAVING count(DISTINCT company_price) = 1
