SELECT CAST(published_at AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE received_at > published_at + INTERVAL 24 HOURS) AS late,
       count(*) FILTER (WHERE received_at > published_at + INTERVAL 24 HOURS) / count(*) AS late_share
FROM news_articles GROUP BY CAST(published_at AS DATE)
