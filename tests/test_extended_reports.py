"""The extended panel, spike onsets in markets, and edge cases of shared operators."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from eventpanel import jobs
from eventpanel.operators import connected_components
from eventpanel.plans import episodes, news, returns
from eventpanel.sources.tables import read_csv_table
from tests.conftest import data_dir

DAY = dt.date(2020, 1, 1)


def test_extended_panel_fits_each_row_on_the_days_before_it(spark):
    random = np.random.default_rng(4)
    days = [DAY + dt.timedelta(days=k) for k in range(120)]
    x = random.normal(size=120)
    y = 0.5 + 2 * x + random.normal(size=120) / 10
    company = spark.createDataFrame([("T", d, float(v)) for d, v in zip(days, y)], "company_ticker string, trading_date date, company_return double")
    index = spark.createDataFrame(
        [("I", None, d, float(v)) for d, v in zip(days, x)], "index_name string, country string, trading_date date, index_return double"
    )
    events = spark.createDataFrame(
        [("T", "I", None, d) for d in days for _ in range(2)] + [("T", None, None, DAY), ("U", "I", None, DAY)],
        "company_ticker string, index_name string, country string, trading_date date",
    )
    found = returns.panel_with_abnormal_returns(events, company, index).collect()
    assert len(found) == events.count()
    for r in found:
        at = (r.trading_date - DAY).days
        n = max(0, at - 30) if r.company_ticker == "T" and r.index_name else 0
        assert r.n == n
        if n < 30:
            assert r.alpha is None and r.abnormal_return is None
        else:
            beta, alpha = np.polyfit(x[:n], y[:n], 1)
            assert np.allclose([r.alpha, r.beta, r.abnormal_return], [alpha, beta, y[at] - alpha - beta * x[at]])


def test_extended_panel_agrees_with_the_event_fits(spark):
    folder = data_dir("sf0.001")
    keys = ["conflict_episode_id", "zero_episode", "company_ticker", "index_name"]
    fits = jobs.market_model_fit(spark, folder).select(*keys, F.col("n").alias("m"), F.col("alpha").alias("a"), F.col("beta").alias("b"))
    rows = jobs.panel_with_abnormal_returns(spark, folder).join(fits, keys)
    off = F.greatest(F.abs(F.col("alpha") - F.col("a")), F.abs(F.col("beta") - F.col("b")))
    worst = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(off).alias("off"), F.max(F.abs(F.col("n") - F.col("m"))).alias("n")).first()
    assert worst.rows > 0 and worst.off < 1e-9 and worst.n == 0


def test_spike_onsets_roll_to_each_market(spark):
    onsets = spark.createDataFrame(
        [("1_20200110", 1, 1.3, dt.date(2020, 1, 10), dt.date(2020, 1, 4), 6)],
        "conflict_episode_id string, conflict_id long, multiplier double, start_date3 date, unofficial_date date, days_before int",
    )
    calendar = spark.createDataFrame([("A", dt.date(2020, 1, 6)), ("B", dt.date(2020, 1, 9)), ("C", DAY)], "country string, trading_date date")
    found = news.spike_onsets_aligned(onsets, calendar.select("country"), calendar).collect()
    assert {(r.country, r.start_trading_date, r.difference_dates) for r in found} == {("A", dt.date(2020, 1, 6), 2), ("B", None, 5), ("C", None, None)}


def test_spike_onsets_job_has_one_row_per_key(spark):
    found = jobs.coverage_spike_onsets_aligned(spark, data_dir("sf0.001"))
    assert found.count() == found.select("conflict_episode_id", "multiplier", "country").distinct().count() > 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(150)] + [(200, 201), (201, 201), (None, 3)], "src int, dst int")
    vertices = spark.createDataFrame([(k,) for k in [*range(151), 200, 201, 300, None]], "id int")
    found = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert found == {**{k: 0 for k in range(151)}, 200: 200, 201: 200, 300: 300}


def test_states_of_empty_locations_are_ignored(spark):
    years = spark.createDataFrame([(1, ""), (2, ","), (3, "A,,B"), (4, ", C"), (5, None)], "conflict_id long, location string")
    found = {(r.state, r.component, r.component_size) for r in episodes.state_conflict_components(years).collect()}
    assert found == {("A", "A", 2), ("B", "A", 2), ("C", "C", 1)}


def test_csv_files_with_other_columns_orders_read_alike(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Dates,PX_LAST,index_name,country\n04.01.2010,1.5,I,X\n05.01.2010,#N/A N/A,I,X\n")
    (tmp_path / "b.csv").write_text("country,index_name,PX_LAST,Dates\nX,J,2.5,04.01.2010\n")
    found = {(r.Dates, r.PX_LAST, r.index_name, r.country) for r in read_csv_table(spark, str(tmp_path), "index_quotes").collect()}
    assert found == {("04.01.2010", 1.5, "I", "X"), ("05.01.2010", None, "I", "X"), ("04.01.2010", 2.5, "J", "X")}


def test_counting_reports_do_not_read_headlines(spark):
    for job in (jobs.daily_article_counts, jobs.language_mix_per_conflict, jobs.top_outlets_per_conflict):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "headline" not in plan.split("Relation")[0]
