-- Rows of the numerically greatest release per conflict-year, if they agree.
WITH v AS (
  SELECT *, TRY_CAST(version AS DECIMAL(20, 6)) AS vnum,
         max(TRY_CAST(version AS DECIMAL(20, 6))) OVER (PARTITION BY conflict_id, year) AS vmax
  FROM conflict_years
), kept AS (
  SELECT DISTINCT * EXCLUDE (vnum, vmax) FROM v WHERE vnum IS NOT DISTINCT FROM vmax
)
SELECT * FROM kept QUALIFY count(*) OVER (PARTITION BY conflict_id, year) = 1
