-- uses: build_episodes
SELECT conflict_episode_id, count(*) AS rows, count(*) FILTER (WHERE zero_episode = 1) AS zero_rows,
       count(DISTINCT start_prec3) AS precisions
FROM build_episodes GROUP BY conflict_episode_id HAVING count(*) >= 2
