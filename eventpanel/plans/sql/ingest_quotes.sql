-- uses: quote_rows
SELECT trading_date, company_ticker, company_name, country, otc, px_last, book_val_per_sh,
       px_to_book_ratio, cur_mkt_cap
FROM quote_rows
