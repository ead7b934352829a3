-- uses: unofficial_onsets, build_price_panel, trading_calendar
WITH pairs AS (
  SELECT o.conflict_episode_id, o.multiplier, o.unofficial_date, c.country
  FROM unofficial_onsets o
  CROSS JOIN (SELECT DISTINCT country FROM build_price_panel WHERE country IS NOT NULL) c
), landed AS (
  SELECT p.*, (SELECT min(t.trading_date) FROM trading_calendar t
               WHERE t.country = p.country AND t.trading_date >= p.unofficial_date) AS day
  FROM pairs p
)
SELECT p.trading_date, p.company_ticker, p.company_name, p.country, p.company_price, p.index_price,
       l.conflict_episode_id, l.multiplier, l.unofficial_date,
       CAST(date_diff('day', l.unofficial_date, l.day) AS INTEGER) AS difference_dates
FROM build_price_panel p
JOIN landed l ON p.country = l.country AND p.trading_date = l.day
WHERE date_diff('day', l.unofficial_date, l.day) <= 3
