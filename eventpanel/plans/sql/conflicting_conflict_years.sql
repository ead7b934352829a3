WITH variants AS (
  SELECT conflict_id, year, count(*) AS n FROM (SELECT DISTINCT * FROM conflict_years) d
  GROUP BY conflict_id, year
)
SELECT c.conflict_id, c.year, count(*) AS rows, count(DISTINCT c.version) AS versions,
       count(DISTINCT c.intensity_level) AS intensity_values
FROM conflict_years c
JOIN variants v ON c.conflict_id IS NOT DISTINCT FROM v.conflict_id AND c.year IS NOT DISTINCT FROM v.year
WHERE v.n > 1
GROUP BY c.conflict_id, c.year
