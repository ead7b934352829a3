-- uses: build_price_panel
SELECT conflict_episode_id, count(*) AS lost_rows, CAST(sum(media_coverage) AS BIGINT) AS lost_coverage
FROM news_coverage n
WHERE NOT EXISTS (SELECT 1 FROM build_price_panel p WHERE p.trading_date = n.date)
GROUP BY conflict_episode_id
