-- uses: event_window_panel
WITH days AS (
  SELECT DISTINCT company_ticker, conflict_episode_id AS episode, trading_date FROM event_window_panel
)
SELECT a.company_ticker, a.episode AS episode_1, b.episode AS episode_2, count(*) AS shared_days,
       min(a.trading_date) AS first_shared_day, max(a.trading_date) AS last_shared_day,
       split_part(a.episode, '_', 1) = split_part(b.episode, '_', 1) AS same_conflict
FROM days a JOIN days b
  ON a.company_ticker = b.company_ticker AND a.trading_date = b.trading_date AND a.episode < b.episode
GROUP BY a.company_ticker, a.episode, b.episode
