-- uses: align_episodes
SELECT conflict_episode_id, zero_episode, country, location, start_date3, start_trading_date, difference_dates
FROM align_episodes
WHERE list_contains(list_transform(string_split(location, ','), lambda x: trim(x)), country)
