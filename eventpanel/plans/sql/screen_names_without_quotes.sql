WITH quoted AS (
  SELECT company_name FROM quotes_domestic UNION SELECT company_name FROM quotes_foreign
), missing AS (
  SELECT DISTINCT company_name FROM company_screen s
  WHERE company_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM quoted q WHERE q.company_name = s.company_name)
)
SELECT m.company_name,
       (SELECT CASE WHEN count(*) = 1 THEN min(q.company_name) END FROM quoted q
        WHERE lower(regexp_replace(q.company_name, '^\s+|\s+$', '', 'g'))
            = lower(regexp_replace(m.company_name, '^\s+|\s+$', '', 'g'))) AS near_name
FROM missing m
