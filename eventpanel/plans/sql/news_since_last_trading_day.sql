-- uses: trading_calendar, ingest_news_articles
WITH spans AS (
  SELECT country, trading_date, lag(trading_date) OVER (PARTITION BY country ORDER BY trading_date) AS prev_trading_date
  FROM trading_calendar
), news AS (
  SELECT conflict_id, CAST(published_at AS DATE) AS day FROM ingest_news_articles WHERE conflict_id IS NOT NULL
)
SELECT s.country, s.trading_date, s.prev_trading_date, count(n.day) AS articles,
       count(*) FILTER (WHERE n.day < s.trading_date) AS closed_day_articles, count(DISTINCT n.conflict_id) AS conflicts
FROM spans s LEFT JOIN news n
  ON n.day <= s.trading_date AND n.day > coalesce(s.prev_trading_date, s.trading_date - 1)
GROUP BY s.country, s.trading_date, s.prev_trading_date
