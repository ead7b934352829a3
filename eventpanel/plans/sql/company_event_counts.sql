-- uses: build_event_panel
SELECT company_ticker, count(DISTINCT trading_date) AS panel_days,
       count(DISTINCT trading_date) FILTER (WHERE conflict_episode_id IS NOT NULL) AS event_days,
       count(DISTINCT conflict_episode_id) AS episodes,
       count(DISTINCT conflict_episode_id) FILTER (WHERE type_start_international = 1) AS international
FROM build_event_panel GROUP BY company_ticker
