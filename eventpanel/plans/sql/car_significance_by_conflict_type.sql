-- uses: cumulative_abnormal_returns, build_episodes
WITH kinds AS (
  SELECT conflict_episode_id, zero_episode, max(type_start_international) AS intl
  FROM build_episodes GROUP BY conflict_episode_id, zero_episode
), classed AS (
  SELECT c.*, CASE WHEN k.intl = 1 THEN 'international' WHEN k.intl = 0 THEN 'internal' ELSE 'unknown' END AS kind
  FROM cumulative_abnormal_returns c
  LEFT JOIN kinds k ON k.conflict_episode_id = c.conflict_episode_id AND k.zero_episode = c.zero_episode
), long AS (
  SELECT 'm1_p1' AS car_window, kind, car_m1_p1 AS car FROM classed
  UNION ALL SELECT '0_p5', kind, car_0_p5 FROM classed
  UNION ALL SELECT 'm10_p10', kind, car_m10_p10 FROM classed
), grouped AS (
  SELECT car_window, kind AS conflict_type, car FROM long WHERE car IS NOT NULL
  UNION ALL SELECT car_window, 'all', car FROM long WHERE car IS NOT NULL
)
SELECT car_window, conflict_type, count(*) AS pairs, avg(car) AS mean_car, stddev_samp(car) AS sd_car,
       CASE WHEN count(*) >= 2 AND stddev_samp(car) > 0
            THEN avg(car) / (stddev_samp(car) / sqrt(count(*))) END AS t_stat
FROM grouped GROUP BY car_window, conflict_type
