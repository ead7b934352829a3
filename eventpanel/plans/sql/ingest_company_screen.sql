-- Typed screen rows; the share token reads as unknown, other unreadable shares are set aside.
SELECT company_name, country_hq,
       CASE WHEN regexp_full_match(rank_2018, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(rank_2018) AS INTEGER) END AS rank_2018,
       arms_sales_2018,
       CASE WHEN regexp_full_match(arms_share_2018, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
            THEN CAST(trim(arms_share_2018) AS DOUBLE) END AS arms_share,
       total_sales_2018
FROM company_screen
WHERE arms_share_2018 IS NULL OR arms_share_2018 = '. .'
   OR regexp_full_match(arms_share_2018, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
