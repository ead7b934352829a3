-- uses: build_price_panel
WITH d AS (SELECT DISTINCT company_ticker, trading_date FROM build_price_panel WHERE trading_date IS NOT NULL),
l AS (SELECT company_ticker, lag(trading_date) OVER (PARTITION BY company_ticker ORDER BY trading_date) AS gap_start,
             trading_date AS gap_end FROM d)
SELECT company_ticker, gap_start, gap_end, CAST(date_diff('day', gap_start, gap_end) AS INTEGER) AS gap_days
FROM l WHERE gap_start IS NOT NULL AND date_diff('day', gap_start, gap_end) > 7
