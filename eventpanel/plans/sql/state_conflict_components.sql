-- Components as the least state reachable over shared locations (a recursive closure).
WITH RECURSIVE parts AS (
  SELECT DISTINCT conflict_id, location, trim(p) AS state
  FROM (SELECT conflict_id, location, unnest(string_split(location, ',')) AS p
        FROM conflict_years WHERE location IS NOT NULL) s
  WHERE trim(p) <> ''
), edges AS (
  SELECT DISTINCT a.state AS src, b.state AS dst FROM parts a JOIN parts b ON a.location = b.location
), reach(state, other) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.state, e.dst FROM reach r JOIN edges e ON r.other = e.src
), comp AS (
  SELECT state, min(other) AS component FROM reach GROUP BY state
)
SELECT c.state, c.component,
       (SELECT count(*) FROM comp c2 WHERE c2.component = c.component) AS component_size,
       (SELECT count(DISTINCT p.conflict_id) FROM parts p WHERE p.state = c.state) AS conflicts
FROM comp c
