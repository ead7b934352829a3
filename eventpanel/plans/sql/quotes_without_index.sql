-- uses: build_price_panel
SELECT country, trading_date, count(*) AS missing_rows
FROM build_price_panel WHERE index_name IS NULL GROUP BY country, trading_date
