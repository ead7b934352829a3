-- uses: abnormal_returns
SELECT conflict_episode_id, zero_episode, company_ticker, index_name,
       sum(abnormal_return) FILTER (WHERE rel_day BETWEEN -1 AND 1) AS car_m1_p1,
       sum(abnormal_return) FILTER (WHERE rel_day BETWEEN 0 AND 5) AS car_0_p5,
       sum(abnormal_return) FILTER (WHERE rel_day BETWEEN -10 AND 10) AS car_m10_p10,
       count(*) FILTER (WHERE rel_day BETWEEN -10 AND 10) AS days
FROM abnormal_returns GROUP BY conflict_episode_id, zero_episode, company_ticker, index_name
