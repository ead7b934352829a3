-- uses: build_price_panel
SELECT country, count(DISTINCT company_name) AS companies, count(*) AS rows
FROM build_price_panel WHERE country IS NOT NULL GROUP BY country
