-- uses: align_episodes
SELECT country, CAST(year(start_trading_date) AS INTEGER) AS year, count(*) AS onsets,
       count(*) FILTER (WHERE type_start_international = 1) AS international,
       count(*) FILTER (WHERE high_intensity_start = 1) AS high_intensity,
       count(*) FILTER (WHERE zero_episode = 1) AS zero_rows
FROM align_episodes WHERE start_trading_date IS NOT NULL
GROUP BY country, year(start_trading_date)
