-- uses: align_episodes, index_daily_returns
SELECT a.conflict_episode_id, a.zero_episode, a.country, i.index_name, a.start_trading_date, i.index_return
FROM align_episodes a
JOIN index_daily_returns i ON i.country = a.country AND i.trading_date = a.start_trading_date
WHERE a.start_trading_date IS NOT NULL
