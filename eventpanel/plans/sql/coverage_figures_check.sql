-- Sixteen self-consistency checks of each distinct coverage row.
WITH d AS (SELECT DISTINCT * FROM news_coverage), c AS (
  SELECT conflict_episode_id, date,
         CAST((CASE WHEN coalesce(rule_before1_3 = (mean_before + CAST(1.3 AS DOUBLE) * sd_before) OR abs(rule_before1_3 - (mean_before + CAST(1.3 AS DOUBLE) * sd_before)) <= 1e-6 * abs((mean_before + CAST(1.3 AS DOUBLE) * sd_before)), false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(rule_after1_3 = (mean_after + CAST(1.3 AS DOUBLE) * sd_after) OR abs(rule_after1_3 - (mean_after + CAST(1.3 AS DOUBLE) * sd_after)) <= 1e-6 * abs((mean_after + CAST(1.3 AS DOUBLE) * sd_after)), false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(rule_before1_5 = (mean_before + CAST(1.5 AS DOUBLE) * sd_before) OR abs(rule_before1_5 - (mean_before + CAST(1.5 AS DOUBLE) * sd_before)) <= 1e-6 * abs((mean_before + CAST(1.5 AS DOUBLE) * sd_before)), false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(rule_after1_5 = (mean_after + CAST(1.5 AS DOUBLE) * sd_after) OR abs(rule_after1_5 - (mean_after + CAST(1.5 AS DOUBLE) * sd_after)) <= 1e-6 * abs((mean_after + CAST(1.5 AS DOUBLE) * sd_after)), false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(rule_before1_8 = (mean_before + CAST(1.8 AS DOUBLE) * sd_before) OR abs(rule_before1_8 - (mean_before + CAST(1.8 AS DOUBLE) * sd_before)) <= 1e-6 * abs((mean_before + CAST(1.8 AS DOUBLE) * sd_before)), false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(rule_after1_8 = (mean_after + CAST(1.8 AS DOUBLE) * sd_after) OR abs(rule_after1_8 - (mean_after + CAST(1.8 AS DOUBLE) * sd_after)) <= 1e-6 * abs((mean_after + CAST(1.8 AS DOUBLE) * sd_after)), false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(rule_before2_0 = (mean_before + CAST(2.0 AS DOUBLE) * sd_before) OR abs(rule_before2_0 - (mean_before + CAST(2.0 AS DOUBLE) * sd_before)) <= 1e-6 * abs((mean_before + CAST(2.0 AS DOUBLE) * sd_before)), false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(rule_after2_0 = (mean_after + CAST(2.0 AS DOUBLE) * sd_after) OR abs(rule_after2_0 - (mean_after + CAST(2.0 AS DOUBLE) * sd_after)) <= 1e-6 * abs((mean_after + CAST(2.0 AS DOUBLE) * sd_after)), false) THEN 0 ELSE 1 END) AS INTEGER) AS rule_failures,
         CAST((CASE WHEN coalesce(unofficial_before1_3 = (CASE WHEN media_coverage > rule_before1_3 THEN 1 ELSE 0 END) AND (media_coverage > rule_before1_3) IS NOT NULL, false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(unofficial_before1_5 = (CASE WHEN media_coverage > rule_before1_5 THEN 1 ELSE 0 END) AND (media_coverage > rule_before1_5) IS NOT NULL, false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(unofficial_before1_8 = (CASE WHEN media_coverage > rule_before1_8 THEN 1 ELSE 0 END) AND (media_coverage > rule_before1_8) IS NOT NULL, false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(unofficial_before2_0 = (CASE WHEN media_coverage > rule_before2_0 THEN 1 ELSE 0 END) AND (media_coverage > rule_before2_0) IS NOT NULL, false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(news_dummy1_3 = (CASE WHEN media_coverage > rule_after1_3 THEN 1 ELSE 0 END) AND (media_coverage > rule_after1_3) IS NOT NULL, false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(news_dummy1_5 = (CASE WHEN media_coverage > rule_after1_5 THEN 1 ELSE 0 END) AND (media_coverage > rule_after1_5) IS NOT NULL, false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(news_dummy1_8 = (CASE WHEN media_coverage > rule_after1_8 THEN 1 ELSE 0 END) AND (media_coverage > rule_after1_8) IS NOT NULL, false) THEN 0 ELSE 1 END) +
         (CASE WHEN coalesce(news_dummy2_0 = (CASE WHEN media_coverage > rule_after2_0 THEN 1 ELSE 0 END) AND (media_coverage > rule_after2_0) IS NOT NULL, false) THEN 0 ELSE 1 END) AS INTEGER) AS flag_failures
  FROM d
)
SELECT conflict_episode_id, date, rule_failures + flag_failures AS failed_checks, rule_failures
FROM c WHERE rule_failures + flag_failures > 0
