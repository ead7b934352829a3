-- Index closes with readable day.month.year dates.
SELECT CAST(try_strptime(Dates, '%d.%m.%Y') AS DATE) AS trading_date, index_name,
       CASE WHEN isnan(PX_LAST) THEN NULL ELSE PX_LAST END AS index_price, country
FROM index_quotes
WHERE try_strptime(Dates, '%d.%m.%Y') IS NOT NULL
