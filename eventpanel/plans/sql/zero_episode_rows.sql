-- uses: resolve_onsets
SELECT r.conflict_id, CAST(year(y.start_date) AS INTEGER) AS year, r.start_date2,
       y.start_date AS start_date3, y.start_prec AS start_prec3,
       CASE WHEN year(y.start_date) <> year(r.start_date2) THEN 0 ELSE r.high_intensity_start END
         AS high_intensity_start,
       r.type_start_international
FROM resolve_onsets r
JOIN (SELECT DISTINCT conflict_id, start_date2, year, start_date, start_prec FROM (
        SELECT * FROM conflict_years WHERE start_prec IN (1, 2) OR start_prec2 IN (1, 2)
        QUALIFY row_number() OVER (
          PARTITION BY conflict_id, start_date2
          ORDER BY year ASC NULLS LAST, version DESC NULLS LAST, location DESC NULLS LAST,
                   side_a DESC NULLS LAST, side_b DESC NULLS LAST, territory_name DESC NULLS LAST,
                   intensity_level DESC NULLS LAST, type_of_conflict DESC NULLS LAST,
                   start_date DESC NULLS LAST, start_prec DESC NULLS LAST,
                   start_prec2 DESC NULLS LAST, region DESC NULLS LAST) = 1) k) y
  ON y.conflict_id = r.conflict_id AND y.start_date2 IS NOT DISTINCT FROM r.start_date2
WHERE r.year = r.first_episode AND r.date_diff > 10
