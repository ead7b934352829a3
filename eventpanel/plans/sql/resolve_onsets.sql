-- Kept episode rows with their onset choice, before zero rows and the last precision filter.
SELECT conflict_id, year, start_date2, first_episode, date_diff, start_date3, start_prec3,
       high_intensity_start, type_start_international
FROM (
  SELECT *,
         CASE WHEN year = first_episode AND date_diff <= 10 THEN start_date
              WHEN year = first_episode AND date_diff > 10 THEN start_date2
              WHEN year <> first_episode THEN start_date2 END AS start_date3,
         CASE WHEN year = first_episode AND date_diff <= 10 THEN start_prec
              WHEN year = first_episode AND date_diff > 10 THEN start_prec2
              WHEN year <> first_episode THEN start_prec2 END AS start_prec3,
         CASE intensity_level WHEN 2 THEN 1 WHEN 1 THEN 0 END AS high_intensity_start,
         CASE WHEN type_of_conflict IN (1, 2, 4) THEN 1 WHEN type_of_conflict = 3 THEN 0 END
           AS type_start_international
  FROM (
    SELECT *, min(year) OVER (PARTITION BY conflict_id) AS first_episode,
           CAST(date_diff('day', start_date, start_date2) AS INTEGER) AS date_diff
    FROM (
      SELECT * FROM conflict_years
      WHERE start_prec IN (1, 2) OR start_prec2 IN (1, 2)
      QUALIFY row_number() OVER (
        PARTITION BY conflict_id, start_date2
        ORDER BY year ASC NULLS LAST, version DESC NULLS LAST, location DESC NULLS LAST,
                 side_a DESC NULLS LAST, side_b DESC NULLS LAST, territory_name DESC NULLS LAST,
                 intensity_level DESC NULLS LAST, type_of_conflict DESC NULLS LAST,
                 start_date DESC NULLS LAST, start_prec DESC NULLS LAST,
                 start_prec2 DESC NULLS LAST, region DESC NULLS LAST) = 1
    ) kept
  ) f
) o
WHERE NOT (year = first_episode AND date_diff IS NULL)
