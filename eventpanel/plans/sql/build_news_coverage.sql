-- uses: daily_article_counts, coverage_baselines, build_episodes
WITH loc AS (
  SELECT conflict_episode_id, conflict_id, start_date3, min(location) AS location
  FROM build_episodes WHERE start_date3 IS NOT NULL GROUP BY ALL
), r AS (
  SELECT d.date, d.conflict_episode_id, d.conflict_id, d.start_date3, l.location, d.media_coverage,
         b.mean_before, b.sd_before, b.mean_after, b.sd_after
  FROM daily_article_counts d
  LEFT JOIN loc l ON l.conflict_episode_id = d.conflict_episode_id AND l.conflict_id = d.conflict_id
                 AND l.start_date3 = d.start_date3
  LEFT JOIN coverage_baselines b ON b.conflict_episode_id = d.conflict_episode_id
)
SELECT date, conflict_episode_id, conflict_id, start_date3, location, media_coverage,
       mean_before, sd_before,
       mean_before + CAST(1.3 AS DOUBLE) * sd_before AS rule_before1_3,
       mean_before + CAST(1.5 AS DOUBLE) * sd_before AS rule_before1_5,
       mean_before + CAST(1.8 AS DOUBLE) * sd_before AS rule_before1_8,
       mean_before + CAST(2.0 AS DOUBLE) * sd_before AS rule_before2_0,
       CASE WHEN media_coverage > mean_before + CAST(1.3 AS DOUBLE) * sd_before THEN 1 ELSE 0 END AS unofficial_before1_3,
       CASE WHEN media_coverage > mean_before + CAST(1.5 AS DOUBLE) * sd_before THEN 1 ELSE 0 END AS unofficial_before1_5,
       CASE WHEN media_coverage > mean_before + CAST(1.8 AS DOUBLE) * sd_before THEN 1 ELSE 0 END AS unofficial_before1_8,
       CASE WHEN media_coverage > mean_before + CAST(2.0 AS DOUBLE) * sd_before THEN 1 ELSE 0 END AS unofficial_before2_0,
       mean_after, sd_after,
       mean_after + CAST(1.3 AS DOUBLE) * sd_after AS rule_after1_3,
       mean_after + CAST(1.5 AS DOUBLE) * sd_after AS rule_after1_5,
       mean_after + CAST(1.8 AS DOUBLE) * sd_after AS rule_after1_8,
       mean_after + CAST(2.0 AS DOUBLE) * sd_after AS rule_after2_0,
       CASE WHEN media_coverage > mean_after + CAST(1.3 AS DOUBLE) * sd_after THEN 1 ELSE 0 END AS news_dummy1_3,
       CASE WHEN media_coverage > mean_after + CAST(1.5 AS DOUBLE) * sd_after THEN 1 ELSE 0 END AS news_dummy1_5,
       CASE WHEN media_coverage > mean_after + CAST(1.8 AS DOUBLE) * sd_after THEN 1 ELSE 0 END AS news_dummy1_8,
       CASE WHEN media_coverage > mean_after + CAST(2.0 AS DOUBLE) * sd_after THEN 1 ELSE 0 END AS news_dummy2_0
FROM r
