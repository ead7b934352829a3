-- uses: build_price_panel, build_event_panel, trading_calendar, company_daily_returns, index_daily_returns, market_model_fit, cumulative_abnormal_returns, build_news_coverage
WITH flags AS (
  SELECT conflict_episode_id, start_date3, date, unnest([1.3, 1.5, 1.8, 2.0])::DOUBLE AS multiplier,
         unnest([unofficial_before1_3, unofficial_before1_5, unofficial_before1_8, unofficial_before2_0]) AS flag
  FROM build_news_coverage
), onsets AS (
  SELECT conflict_episode_id, multiplier, min(date) AS day
  FROM flags WHERE flag = 1 AND date < start_date3 GROUP BY conflict_episode_id, multiplier
), spikes AS (
  SELECT o.conflict_episode_id, o.multiplier, t.country, min(t.trading_date) AS spike_date
  FROM onsets o JOIN trading_calendar t ON t.trading_date BETWEEN o.day AND o.day + 3
  GROUP BY o.conflict_episode_id, o.multiplier, t.country
), panel_days AS (
  SELECT company_ticker, trading_date, lag(trading_date) OVER w AS day_before, lead(trading_date) OVER w AS day_after
  FROM (SELECT DISTINCT company_ticker, trading_date FROM build_price_panel WHERE trading_date IS NOT NULL)
  WINDOW w AS (PARTITION BY company_ticker ORDER BY trading_date)
), events AS (
  SELECT DISTINCT conflict_episode_id, zero_episode, company_ticker, index_name, country, trading_date FROM build_event_panel
), reactions AS (
  SELECT s.multiplier, any_value(c.car_m1_p1) AS official_car,
         sum(r.company_return - (f.alpha + f.beta * i.index_return)) AS news_car
  FROM events e
  JOIN cumulative_abnormal_returns c USING (conflict_episode_id, zero_episode, company_ticker, index_name)
  JOIN market_model_fit f USING (conflict_episode_id, zero_episode, company_ticker, index_name)
  JOIN spikes s ON s.conflict_episode_id = e.conflict_episode_id AND s.country = e.country AND s.spike_date < e.trading_date
  JOIN panel_days d ON d.company_ticker = e.company_ticker AND d.trading_date = s.spike_date
  JOIN company_daily_returns r ON r.company_ticker = e.company_ticker
   AND r.trading_date IN (d.day_before, d.trading_date, d.day_after)
  JOIN index_daily_returns i ON i.index_name = e.index_name AND i.country = e.country AND i.trading_date = r.trading_date
  WHERE c.car_m1_p1 IS NOT NULL AND r.company_return IS NOT NULL AND i.index_return IS NOT NULL
  GROUP BY e.conflict_episode_id, e.zero_episode, e.company_ticker, e.index_name, e.country, s.multiplier
)
SELECT multiplier, count(*) AS pairs, avg(official_car) AS mean_official, avg(news_car) AS mean_news,
       avg(news_car - official_car) AS mean_difference, stddev_samp(news_car - official_car) AS sd_difference,
       avg(news_car - official_car) / nullif(stddev_samp(news_car - official_car) / sqrt(count(*)), 0) AS t_stat
FROM reactions GROUP BY multiplier
