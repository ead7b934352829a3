-- Ordinary and zero onset rows with a precise onset, keyed by conflict and onset day.
WITH kept AS (
  SELECT * FROM conflict_years
  WHERE start_prec IN (1, 2) OR start_prec2 IN (1, 2)
  QUALIFY row_number() OVER (
    PARTITION BY conflict_id, start_date2
    ORDER BY year ASC NULLS LAST, version DESC NULLS LAST, location DESC NULLS LAST,
             side_a DESC NULLS LAST, side_b DESC NULLS LAST, territory_name DESC NULLS LAST,
             intensity_level DESC NULLS LAST, type_of_conflict DESC NULLS LAST,
             start_date DESC NULLS LAST, start_prec DESC NULLS LAST,
             start_prec2 DESC NULLS LAST, region DESC NULLS LAST) = 1
), f AS (
  SELECT *, min(year) OVER (PARTITION BY conflict_id) AS first_year,
         date_diff('day', start_date, start_date2) AS gap,
         CASE intensity_level WHEN 2 THEN 1 WHEN 1 THEN 0 END AS hi,
         CASE WHEN type_of_conflict IN (1, 2, 4) THEN 1 WHEN type_of_conflict = 3 THEN 0 END AS intl
  FROM kept
), rows AS (
  SELECT conflict_id, 0 AS zero_episode,
         CASE WHEN year = first_year AND gap <= 10 THEN start_date ELSE start_date2 END AS start_date3,
         CASE WHEN year = first_year AND gap <= 10 THEN start_prec ELSE start_prec2 END AS start_prec3,
         hi, intl, location, side_a, side_b, territory_name, region, version
  FROM f WHERE NOT (year = first_year AND gap IS NULL)
  UNION ALL
  SELECT conflict_id, 1, start_date, start_prec,
         CASE WHEN year(start_date) <> year(start_date2) THEN 0 ELSE hi END,
         intl, location, side_a, side_b, territory_name, region, version
  FROM f WHERE year = first_year AND gap > 10
)
SELECT conflict_id, CAST(conflict_id AS VARCHAR) || '_' || strftime(start_date3, '%Y%m%d') AS conflict_episode_id,
       zero_episode, 1 AS official_start, start_date3, start_prec3,
       hi AS high_intensity_start, intl AS type_start_international,
       location, side_a, side_b, territory_name, region, version
FROM rows WHERE start_prec3 IN (1, 2)
