-- uses: build_episodes, ingest_news_articles
WITH ep AS (
  SELECT DISTINCT conflict_episode_id, conflict_id, start_date3 FROM build_episodes WHERE start_date3 IS NOT NULL
), grid AS (
  SELECT ep.*, CAST(t.o AS INTEGER) AS "offset", ep.start_date3 + CAST(t.o AS INTEGER) AS date
  FROM ep CROSS JOIN range(-30, 31) t(o)
), counts AS (
  SELECT conflict_id, CAST(published_at AS DATE) AS date, count(*) AS n
  FROM ingest_news_articles WHERE conflict_id IS NOT NULL GROUP BY ALL
)
SELECT g.conflict_episode_id, g.conflict_id, g.start_date3, g.date, g."offset",
       coalesce(c.n, 0) AS media_coverage
FROM grid g LEFT JOIN counts c ON c.conflict_id = g.conflict_id AND c.date = g.date
