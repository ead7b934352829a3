-- uses: build_event_panel, company_daily_returns, index_daily_returns
WITH pairs AS (
  SELECT DISTINCT conflict_episode_id, zero_episode, company_ticker, index_name, country, trading_date
  FROM build_event_panel WHERE conflict_episode_id IS NOT NULL AND index_name IS NOT NULL
), obs AS (
  SELECT p.conflict_episode_id, p.zero_episode, p.company_ticker, p.index_name,
         c.company_return AS y, i.index_return AS x
  FROM pairs p
  JOIN company_daily_returns c ON c.company_ticker = p.company_ticker
   AND c.trading_date BETWEEN p.trading_date - 250 AND p.trading_date - 31
  JOIN index_daily_returns i ON i.index_name = p.index_name AND i.country = p.country
   AND i.trading_date = c.trading_date
  WHERE c.company_return IS NOT NULL AND i.index_return IS NOT NULL
)
SELECT conflict_episode_id, zero_episode, company_ticker, index_name, regr_count(y, x) AS n,
       regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta, regr_r2(y, x) AS r2
FROM obs GROUP BY conflict_episode_id, zero_episode, company_ticker, index_name
HAVING regr_count(y, x) >= 30 AND regr_sxx(y, x) > 0
