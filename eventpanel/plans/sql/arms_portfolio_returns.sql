-- uses: build_price_panel, company_daily_returns
SELECT m.country, m.trading_date, count(*) AS companies,
       sum(w.weight * r.company_return) / sum(w.weight) AS portfolio_return,
       avg(r.company_return) AS equal_return
FROM (SELECT DISTINCT country, company_ticker, trading_date FROM build_price_panel WHERE country IS NOT NULL) m
JOIN company_daily_returns r
  ON r.company_ticker = m.company_ticker AND r.trading_date = m.trading_date AND r.company_return IS NOT NULL
JOIN (
    SELECT country, company_ticker, trading_date, any_value(company_market_cap) AS weight
    FROM build_price_panel
    GROUP BY country, company_ticker, trading_date
    HAVING count(DISTINCT company_market_cap) = 1
) w ON w.country = m.country AND w.company_ticker = m.company_ticker AND w.trading_date = r.prev_date AND w.weight > 0
GROUP BY m.country, m.trading_date
