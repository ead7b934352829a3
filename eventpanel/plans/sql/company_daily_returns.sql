-- uses: price_returns
SELECT company_ticker, trading_date, prev_date, company_return FROM price_returns
