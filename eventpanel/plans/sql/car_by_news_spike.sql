-- uses: cumulative_abnormal_returns, unofficial_onsets
SELECT EXISTS (SELECT 1 FROM unofficial_onsets o WHERE o.conflict_episode_id = c.conflict_episode_id
               AND o.multiplier = CAST(1.3 AS DOUBLE)) AS spiked,
       count(*) AS pairs, avg(car_m1_p1) AS mean_car_m1_p1, avg(car_0_p5) AS mean_car_0_p5
FROM cumulative_abnormal_returns c GROUP BY ALL
