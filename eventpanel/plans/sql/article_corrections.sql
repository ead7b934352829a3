SELECT article_id, count(*) AS versions, min(received_at) AS first_received,
       max(received_at) AS last_received, count(DISTINCT headline) >= 2 AS headline_changed
FROM (SELECT DISTINCT * FROM news_articles) d
GROUP BY article_id HAVING count(*) > 1
