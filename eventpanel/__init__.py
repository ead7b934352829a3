"""Spark-native preparation of event-study datasets.

The package turns yearly conflict records into precisely dated episodes,
cleans and screens daily share-price feeds, derives each market's trading
calendar, rolls every episode forward to the next trading day with an as-of
join, rebuilds and checks news-coverage spike measures, and joins the results
into company-by-day panels ready for event studies.

Layout:

- ``functions``: column expressions (date parsing, recodes, keys, numbers).
- ``operators``: generic DataFrame operators (keep-first dedup, as-of join,
  quarantine split, gap clustering, connected components, grouped OLS).
- ``sources``: declared schemas, table readers, delimited-text and workbook
  readers and writers.
- ``plans``: the study's composed DataFrame -> DataFrame steps.
- ``streaming``: Structured Streaming jobs over the article and quote feeds.
- ``jobs``: runnable jobs taking ``(spark, data_dir)``.

Every operator only builds a logical plan; nothing collects rows to the
driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
