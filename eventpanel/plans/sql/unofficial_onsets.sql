WITH flags AS (
  SELECT conflict_episode_id, conflict_id, start_date3, date, CAST(1.3 AS DOUBLE) AS multiplier, unofficial_before1_3 AS flag FROM news_coverage
  UNION ALL SELECT conflict_episode_id, conflict_id, start_date3, date, CAST(1.5 AS DOUBLE), unofficial_before1_5 FROM news_coverage
  UNION ALL SELECT conflict_episode_id, conflict_id, start_date3, date, CAST(1.8 AS DOUBLE), unofficial_before1_8 FROM news_coverage
  UNION ALL SELECT conflict_episode_id, conflict_id, start_date3, date, CAST(2.0 AS DOUBLE), unofficial_before2_0 FROM news_coverage
)
SELECT conflict_episode_id, arg_min(conflict_id, date) AS conflict_id, multiplier,
       arg_min(start_date3, date) AS start_date3, min(date) AS unofficial_date,
       CAST(date_diff('day', min(date), arg_min(start_date3, date)) AS INTEGER) AS days_before
FROM flags WHERE flag = 1 AND date < start_date3
GROUP BY conflict_episode_id, multiplier
