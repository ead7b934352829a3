-- uses: build_episodes, align_episodes
SELECT e.conflict_episode_id,
       (SELECT count(DISTINCT n.date) FROM news_coverage n WHERE n.conflict_episode_id = e.conflict_episode_id) AS news_days,
       (SELECT count(DISTINCT a.country) FROM align_episodes a
        WHERE a.conflict_episode_id = e.conflict_episode_id AND a.start_trading_date IS NOT NULL) AS aligned_markets
FROM (SELECT DISTINCT conflict_episode_id FROM build_episodes WHERE conflict_episode_id IS NOT NULL) e
