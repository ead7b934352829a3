-- uses: build_price_panel
SELECT company_ticker, min(company_name) AS company_name, min(country) AS country,
       min(trading_date) AS first_day, max(trading_date) AS last_day,
       count(DISTINCT trading_date) AS days,
       count(DISTINCT trading_date) FILTER (WHERE company_price IS NOT NULL) AS priced_days
FROM build_price_panel GROUP BY company_ticker
