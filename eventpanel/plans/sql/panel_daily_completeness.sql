-- uses: build_price_panel
SELECT country, trading_date, count(DISTINCT company_ticker) AS companies,
       count(DISTINCT company_ticker) FILTER (WHERE company_price IS NOT NULL) AS priced,
       bool_or(index_price IS NOT NULL) AS index_present
FROM build_price_panel GROUP BY country, trading_date
