-- uses: build_episodes
SELECT region, CAST(year(start_date3) AS INTEGER) AS year, count(*) AS episodes,
       count(*) FILTER (WHERE zero_episode = 1) AS zero_rows,
       count(*) FILTER (WHERE type_start_international = 1) AS international
FROM build_episodes WHERE start_date3 IS NOT NULL
GROUP BY region, year(start_date3)
