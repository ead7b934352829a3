-- uses: ingest_news_articles
WITH l AS (
  SELECT conflict_id, coalesce(language, 'unknown') AS language, count(*) AS articles
  FROM ingest_news_articles WHERE conflict_id IS NOT NULL GROUP BY ALL
)
SELECT conflict_id, language, articles, articles / sum(articles) OVER (PARTITION BY conflict_id) AS share FROM l
