-- uses: build_episodes, panel_countries
SELECT e.conflict_episode_id, e.zero_episode, e.start_date3, c.country
FROM build_episodes e CROSS JOIN panel_countries c
