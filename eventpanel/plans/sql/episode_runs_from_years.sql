WITH yrs AS (
  SELECT DISTINCT conflict_id, year FROM conflict_years
), grouped AS (
  SELECT *, year - row_number() OVER (PARTITION BY conflict_id ORDER BY year) AS grp FROM yrs
), runs AS (
  SELECT conflict_id, min(year) AS run_start, max(year) AS run_end, count(*) AS years
  FROM grouped GROUP BY conflict_id, grp
)
SELECT r.conflict_id, CAST(r.run_start AS INTEGER) AS run_start, CAST(r.run_end AS INTEGER) AS run_end,
       CAST(r.years AS INTEGER) AS years,
       (SELECT count(DISTINCT c.start_date2) FROM conflict_years c
        WHERE c.conflict_id = r.conflict_id AND c.year BETWEEN r.run_start AND r.run_end) AS onset_dates,
       CAST(coalesce((SELECT max(CASE WHEN c.ep_end = 1 THEN 1 ELSE 0 END) FROM conflict_years c
                      WHERE c.conflict_id = r.conflict_id AND c.year = r.run_end), 0) AS INTEGER) AS ended
FROM runs r
