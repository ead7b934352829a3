-- uses: screen_names_without_quotes, ingest_quotes
-- Full stops go, other signs become spaces, and legal forms at the end are dropped.
WITH names AS (
  SELECT 'screen' AS side, company_name AS name FROM screen_names_without_quotes
  UNION ALL
  SELECT DISTINCT 'quote', company_name
  FROM (SELECT company_name FROM quotes_domestic UNION SELECT company_name FROM quotes_foreign)
  WHERE company_name NOT IN (SELECT company_name FROM company_screen WHERE company_name IS NOT NULL)
), plain AS (
  SELECT side, name,
         regexp_replace(trim(regexp_replace(replace(lower(name), '.', ''), '[^\p{L}\p{M}\p{Nd}]+', ' ', 'g')),
           '((^| )(corp|corporation|inc|incorporated|ltd|limited|co|company|plc|ag|sa))+$', '') AS plain
  FROM names
), pairs AS (
  SELECT s.name AS company_name, q.name AS quoted_name, levenshtein(s.plain, q.plain) AS edits
  FROM plain s JOIN plain q ON s.side = 'screen' AND q.side = 'quote' AND s.plain <> '' AND q.plain <> ''
)
SELECT company_name, quoted_name, CAST(edits AS INTEGER) AS edits,
       (SELECT count(*) FROM ingest_quotes i WHERE i.company_name = quoted_name) AS quote_rows
FROM pairs WHERE edits <= 2
QUALIFY edits = min(edits) OVER (PARTITION BY company_name)
