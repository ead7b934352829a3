-- uses: ingest_quotes, ingest_index_quotes, screen_companies
SELECT q.trading_date, q.company_ticker, q.company_name, q.otc,
       q.px_last AS company_price, q.px_to_book_ratio AS company_price_to_book,
       q.cur_mkt_cap AS company_market_cap, i.index_name, i.index_price, q.country
FROM ingest_quotes q
LEFT JOIN ingest_index_quotes i
  ON q.trading_date = i.trading_date AND q.country IS NOT DISTINCT FROM i.country
WHERE q.company_name IN (SELECT company_name FROM screen_companies)
