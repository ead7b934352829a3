-- uses: price_days
SELECT company_ticker, trading_date, prev_date, prev_price, price,
       CASE WHEN prev_price <> 0 THEN price / prev_price - 1 END AS company_return
FROM (SELECT *, lag(trading_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
      FROM price_days WINDOW w AS (PARTITION BY company_ticker ORDER BY trading_date)) l
WHERE prev_date IS NOT NULL
