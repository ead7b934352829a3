-- uses: market_model_fit, event_window_panel, company_daily_returns, index_daily_returns
SELECT f.conflict_episode_id, f.zero_episode, f.company_ticker, f.index_name, w.rel_day, w.trading_date,
       c.company_return - (f.alpha + f.beta * i.index_return) AS abnormal_return
FROM market_model_fit f
JOIN event_window_panel w ON w.conflict_episode_id = f.conflict_episode_id
 AND w.zero_episode = f.zero_episode AND w.company_ticker = f.company_ticker
JOIN company_daily_returns c ON c.company_ticker = w.company_ticker AND c.trading_date = w.trading_date
JOIN index_daily_returns i ON i.index_name = f.index_name AND i.country = w.country AND i.trading_date = w.trading_date
WHERE c.company_return IS NOT NULL AND i.index_return IS NOT NULL
