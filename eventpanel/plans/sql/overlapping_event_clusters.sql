-- uses: align_episodes
WITH days AS (
  SELECT country, start_trading_date AS day, count(*) AS episodes
  FROM align_episodes WHERE start_trading_date IS NOT NULL GROUP BY country, start_trading_date
), marked AS (
  SELECT *, CASE WHEN date_diff('day', lag(day) OVER (PARTITION BY country ORDER BY day), day) <= 30
                 THEN 0 ELSE 1 END AS opens
  FROM days
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY country ORDER BY day ROWS UNBOUNDED PRECEDING) AS cluster FROM marked
)
SELECT country, min(day) AS cluster_start, max(day) AS cluster_end, count(*) AS event_days,
       CAST(sum(episodes) AS BIGINT) AS episodes
FROM numbered GROUP BY country, cluster
