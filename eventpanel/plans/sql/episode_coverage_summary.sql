WITH d AS (SELECT DISTINCT * FROM news_coverage), m AS (
  SELECT *, max(media_coverage) OVER (PARTITION BY conflict_episode_id) AS peak FROM d
)
SELECT conflict_episode_id, count(DISTINCT date) AS days_present,
       CAST(sum(media_coverage) AS BIGINT) AS total_coverage, max(media_coverage) AS peak_coverage,
       min(date) FILTER (WHERE media_coverage = peak) AS peak_date,
       max(media_coverage) FILTER (WHERE date = start_date3) AS onset_coverage,
       count(DISTINCT date) FILTER (WHERE date < start_date3 AND unofficial_before1_3 = 1) AS pre_spike_days
FROM m GROUP BY conflict_episode_id
