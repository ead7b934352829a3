-- uses: ingest_index_quotes, build_price_panel
SELECT DISTINCT country, trading_date
FROM (SELECT country, trading_date FROM ingest_index_quotes
      UNION ALL SELECT country, trading_date FROM build_price_panel) d
WHERE country IS NOT NULL
