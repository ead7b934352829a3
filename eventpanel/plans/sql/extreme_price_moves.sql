-- uses: price_returns
SELECT company_ticker, trading_date, prev_date, prev_price, price, company_return
FROM price_returns WHERE abs(company_return) > 0.5
