-- uses: align_episodes
SELECT country,
       CASE WHEN difference_dates IS NULL THEN 'none' WHEN difference_dates = 0 THEN 'same_day'
            WHEN difference_dates BETWEEN 1 AND 3 THEN 'rolled' WHEN difference_dates > 3 THEN 'beyond' END AS outcome,
       count(*) AS episodes
FROM align_episodes GROUP BY ALL
