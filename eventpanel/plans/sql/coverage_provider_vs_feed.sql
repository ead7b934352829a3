-- uses: build_news_coverage
WITH p AS (
  SELECT conflict_episode_id, date, max(media_coverage) AS provider_count
  FROM (SELECT DISTINCT * FROM news_coverage) d GROUP BY conflict_episode_id, date
), f AS (
  SELECT conflict_episode_id, date, max(media_coverage) AS feed_count
  FROM build_news_coverage GROUP BY conflict_episode_id, date
)
SELECT coalesce(p.conflict_episode_id, f.conflict_episode_id) AS conflict_episode_id,
       coalesce(p.date, f.date) AS date, p.provider_count, f.feed_count,
       f.feed_count - p.provider_count AS difference
FROM p FULL JOIN f ON p.conflict_episode_id = f.conflict_episode_id AND p.date = f.date
