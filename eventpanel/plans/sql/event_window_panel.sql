-- uses: align_episodes, build_price_panel, price_days
WITH ev AS (
  SELECT DISTINCT conflict_episode_id, zero_episode, country, start_trading_date
  FROM align_episodes WHERE start_trading_date IS NOT NULL
), td AS (
  SELECT company_ticker, trading_date,
         row_number() OVER (PARTITION BY company_ticker ORDER BY trading_date) AS pos
  FROM (SELECT DISTINCT company_ticker, trading_date FROM build_price_panel WHERE trading_date IS NOT NULL) d
), anchor AS (
  SELECT DISTINCT ev.conflict_episode_id, ev.zero_episode, ev.country, p.company_ticker, td.pos AS p0
  FROM ev
  JOIN build_price_panel p ON p.country = ev.country AND p.trading_date = ev.start_trading_date
  JOIN td ON td.company_ticker = p.company_ticker AND td.trading_date = ev.start_trading_date
)
SELECT a.conflict_episode_id, a.zero_episode, a.country, a.company_ticker,
       CAST(td.pos - a.p0 AS INTEGER) AS rel_day, td.trading_date, pd.price AS company_price
FROM anchor a
JOIN td ON td.company_ticker = a.company_ticker AND td.pos BETWEEN a.p0 - 10 AND a.p0 + 10
LEFT JOIN price_days pd ON pd.company_ticker = td.company_ticker AND pd.trading_date = td.trading_date
