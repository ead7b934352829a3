WITH d AS (SELECT DISTINCT * FROM news_coverage)
SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY conflict_episode_id, date) = 1
