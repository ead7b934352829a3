-- An article is new in the year of its first delivery and replaced in every later one with a delivery.
WITH years AS (
  SELECT article_id, year(received_at) AS year, count(*) AS deliveries,
         min(year(received_at)) OVER (PARTITION BY article_id) AS first_year
  FROM news_articles GROUP BY article_id, year(received_at)
), folds AS (
  SELECT year, sum(deliveries) AS deliveries, count(*) FILTER (WHERE year = first_year) AS new_articles,
         count(*) FILTER (WHERE year > first_year) AS replaced_articles
  FROM years GROUP BY year
)
SELECT CAST(year AS INTEGER) AS year, CAST(deliveries AS BIGINT) AS deliveries, new_articles, replaced_articles,
       CAST(sum(new_articles) OVER (ORDER BY year) AS BIGINT) AS articles
FROM folds
