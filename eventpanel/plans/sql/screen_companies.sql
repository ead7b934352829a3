-- Names whose share text reads as a number of at least 50.
SELECT company_name, max(share) AS arms_share
FROM (SELECT company_name,
             CASE WHEN regexp_full_match(arms_share_2018, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                  THEN CAST(trim(arms_share_2018) AS DOUBLE) END AS share
      FROM company_screen) s
WHERE share >= 50
GROUP BY company_name
