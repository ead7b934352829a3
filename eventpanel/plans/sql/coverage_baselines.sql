-- uses: daily_article_counts
SELECT conflict_episode_id,
       avg(media_coverage) FILTER (WHERE "offset" BETWEEN -30 AND -1) AS mean_before,
       stddev_samp(media_coverage) FILTER (WHERE "offset" BETWEEN -30 AND -1) AS sd_before,
       avg(media_coverage) FILTER (WHERE "offset" BETWEEN 1 AND 30) AS mean_after,
       stddev_samp(media_coverage) FILTER (WHERE "offset" BETWEEN 1 AND 30) AS sd_after
FROM daily_article_counts GROUP BY conflict_episode_id
