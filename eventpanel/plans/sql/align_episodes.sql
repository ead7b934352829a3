-- uses: build_episodes, build_price_panel, trading_calendar
-- The next trading day as a correlated minimum over the calendar.
WITH pairs AS (
  SELECT e.*, c.country
  FROM build_episodes e
  CROSS JOIN (SELECT DISTINCT country FROM build_price_panel WHERE country IS NOT NULL) c
), nx AS (
  SELECT p.*, (SELECT min(t.trading_date) FROM trading_calendar t
               WHERE t.country = p.country AND t.trading_date >= p.start_date3) AS next_day
  FROM pairs p
)
SELECT conflict_id, conflict_episode_id, zero_episode, official_start, start_date3, start_prec3,
       CASE WHEN date_diff('day', start_date3, next_day) <= 3 THEN next_day END AS start_trading_date,
       CAST(date_diff('day', start_date3, next_day) AS INTEGER) AS difference_dates,
       high_intensity_start, type_start_international, location, side_a, side_b,
       territory_name, region, version, country
FROM nx
