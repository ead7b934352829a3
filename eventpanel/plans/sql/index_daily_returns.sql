-- uses: ingest_index_quotes
WITH days AS (
  SELECT index_name, country, trading_date, max(index_price) AS price
  FROM ingest_index_quotes WHERE country IS NOT NULL AND index_price IS NOT NULL
  GROUP BY index_name, country, trading_date HAVING count(DISTINCT index_price) = 1
), l AS (
  SELECT *, lag(trading_date) OVER w AS prev_date, lag(price) OVER w AS prev_price
  FROM days WINDOW w AS (PARTITION BY index_name, country ORDER BY trading_date)
)
SELECT index_name, country, trading_date, prev_date,
       CASE WHEN prev_price <> 0 THEN price / prev_price - 1 END AS index_return
FROM l WHERE prev_date IS NOT NULL
