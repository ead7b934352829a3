-- Valid conflict-years: year 1946-2019, intensity 1 or 2, both precisions 1-5.
SELECT conflict_id, location, side_a, side_b, territory_name, year, intensity_level,
       type_of_conflict, start_date, start_prec, start_date2, start_prec2, region, version
FROM conflict_years
WHERE year BETWEEN 1946 AND 2019 AND intensity_level IN (1, 2)
  AND start_prec BETWEEN 1 AND 5 AND start_prec2 BETWEEN 1 AND 5
