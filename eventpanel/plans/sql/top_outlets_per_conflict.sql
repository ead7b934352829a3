-- uses: ingest_news_articles
WITH o AS (
  SELECT conflict_id, outlet, count(DISTINCT article_id) AS articles
  FROM ingest_news_articles WHERE conflict_id IS NOT NULL GROUP BY conflict_id, outlet
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY conflict_id ORDER BY articles DESC, outlet ASC) AS INTEGER) AS rank FROM o
)
SELECT conflict_id, rank, outlet, articles FROM r WHERE rank <= 5
