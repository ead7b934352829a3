-- Usable quote rows of each feed, typed, with the feed they came from.
SELECT feed, CAST(try_strptime(Dates, '%d.%m.%Y') AS DATE) AS trading_date,
       company_ticker, company_name, country, otc,
       CASE WHEN isnan(PX_LAST) THEN NULL ELSE PX_LAST END AS px_last,
       CASE WHEN isnan(BOOK_VAL_PER_SH) THEN NULL ELSE BOOK_VAL_PER_SH END AS book_val_per_sh,
       CASE WHEN isnan(PX_TO_BOOK_RATIO) THEN NULL ELSE PX_TO_BOOK_RATIO END AS px_to_book_ratio,
       CASE WHEN isnan(CUR_MKT_CAP) THEN NULL ELSE CUR_MKT_CAP END AS cur_mkt_cap
FROM (SELECT 'domestic' AS feed, * FROM quotes_domestic
      UNION ALL BY NAME SELECT 'foreign' AS feed, * FROM quotes_foreign) q
WHERE Dates IS NOT NULL AND Dates <> '#NAME?'
  AND try_strptime(Dates, '%d.%m.%Y') IS NOT NULL
  AND NOT (coalesce(isnan(PX_LAST), true) AND coalesce(isnan(BOOK_VAL_PER_SH), true)
           AND coalesce(isnan(PX_TO_BOOK_RATIO), true) AND coalesce(isnan(CUR_MKT_CAP), true))
