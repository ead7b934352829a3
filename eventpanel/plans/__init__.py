"""The study's composed DataFrame -> DataFrame steps.

- ``episodes``: conflict years to dated onsets, and checks of the yearly records.
- ``panel``: quote and index ingest, the company screen, the price panel and calendars.
- ``align``: rolling episodes to trading days and the event panel.
- ``news``: the coverage sheet, its rebuild from the article feed, and feed summaries.
- ``returns``: daily returns, event windows, market models and abnormal returns.
- ``export``: delimited-text export of the study tables.
"""
