-- uses: ingest_quotes, screen_companies
WITH quoted AS (
  SELECT company_name, count(*) AS quote_rows FROM ingest_quotes GROUP BY company_name
), listed AS (
  SELECT company_name,
         max(CASE WHEN regexp_full_match(arms_share_2018, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                  THEN CAST(trim(arms_share_2018) AS DOUBLE) END) AS best
  FROM company_screen GROUP BY company_name
)
SELECT q.company_name,
       CASE WHEN l.company_name IS NULL THEN 'absent'
            WHEN l.best IS NULL THEN 'unknown_share' ELSE 'below_50' END AS reason,
       q.quote_rows
FROM quoted q LEFT JOIN listed l ON q.company_name = l.company_name
WHERE NOT EXISTS (SELECT 1 FROM screen_companies s WHERE s.company_name = q.company_name)
