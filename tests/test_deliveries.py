"""Tables and panels from delivered workbooks."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpanel import jobs
from eventpanel.plans import releases
from eventpanel.plans.episodes import USED_COLUMNS, build_episodes
from eventpanel.plans.releases import episode_history
from eventpanel.plans.sql import composed_sql
from eventpanel.sources.deliveries import SCREEN_SHARES_SQL, latest_files, read_delivered
from eventpanel.sources.schemas import RAW_SCHEMAS
from eventpanel.sources.tables import table_path
from eventpanel.sources.workbook import read_sheets
from tests.conftest import assert_same_rows, data_dir, duck_for
from tests.test_workbook import build_workbook

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def delivered_tables(spark, con, path, kinds):
    """Put the tables read from the workbooks in place of the given ones."""
    for kind in kinds:
        arrow = read_delivered(spark, path, kind).toArrow()
        con.register(f"{kind}_arrow", arrow)
        con.execute(f"CREATE OR REPLACE VIEW {kind} AS SELECT * FROM {kind}_arrow")


def test_latest_delivery_counts_once(spark):
    day = dt.datetime(2020, 1, 1)
    rows = [
        (1, "a", "company_screen", day, b"old"),
        (1, "a", "company_screen", day + dt.timedelta(1), b"new"),
        (1, "a", "company_screen", day + dt.timedelta(1), b"new"),
        (2, "b", "company_screen", day, b"other"),
        (3, "c", "news_coverage", day, b"news"),
    ]
    deliveries = spark.createDataFrame(rows, "file_id long, file_name string, kind string, received_at timestamp, content binary")
    files = latest_files(deliveries, "company_screen").collect()
    assert sorted((r.path, bytes(r.content)) for r in files) == [("a", b"new"), ("b", b"other")]


@pytest.mark.parametrize("sheet, message", [("2018", "header lacks"), ("2017", "no sheet named")])
def test_missing_header_or_sheet_fails(spark, sheet, message):
    files = spark.createDataFrame([("a", build_workbook())], "path string, content binary")
    with pytest.raises(Exception, match=message):
        read_sheets(files, RAW_SCHEMAS["company_screen"], sheet, 3).collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_screen_shares(spark, folder):
    path = data_dir(folder)
    result = jobs.ingest_workbook_sheets(spark, path)
    con = duck_for(path)
    delivered_tables(spark, con, path, ["company_screen"])
    expected = con.sql(SCREEN_SHARES_SQL)
    assert expected.columns == result.columns
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("folder", FOLDERS)
def test_panel_from_workbooks(spark, folder):
    path = data_dir(folder)
    result = jobs.study_panel_from_workbooks(spark, path)
    con = duck_for(path)
    delivered_tables(spark, con, path, ["conflict_years", "company_screen", "news_coverage"])
    con.execute(f"CREATE TABLE event_panel AS {composed_sql('build_event_panel')}")
    expected = con.sql(releases.DAILY_COVERAGE_SQL)
    assert expected.columns == result.columns
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("folder", FOLDERS)
def test_revision_impact(spark, folder):
    path = data_dir(folder)
    result = jobs.release_revision_impact(spark, path)
    con = duck_for(path)
    for release in ("current", "revised"):
        con.execute(f"CREATE TABLE {release}_episodes AS {composed_sql('build_episodes')}")
        con.execute(f"CREATE TABLE {release}_panel AS {composed_sql('build_event_panel')}")
        delivered_tables(spark, con, path, ["conflict_years"])
    expected = con.sql(releases.REVISION_IMPACT_SQL)
    assert expected.columns == result.columns
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_gives_back_each_release(spark, folder):
    path = data_dir(folder)
    history = jobs.episode_release_history(spark, path).persist()
    deliveries = spark.read.parquet(table_path(path, "workbook_deliveries"))
    times = sorted(r[0] for r in deliveries.where("kind = 'conflict_years'").select("received_at").distinct().collect())
    for moment in [*times[:2], times[len(times) // 2], *times[-2:]]:
        files = latest_files(deliveries.where(F.col("received_at") <= F.lit(moment)), "conflict_years")
        release = build_episodes(read_sheets(files, RAW_SCHEMAS["conflict_years"], 0, 0)).distinct()
        at_moment = (F.col("known_from") <= F.lit(moment)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(moment)))
        known = history.where(at_moment).select(release.columns)
        assert_same_rows(known, [tuple(r) for r in release.collect()])
    assert history.where("known_until <= known_from").count() == 0


def test_history_merges_unchanged_releases_and_keeps_returns_apart(spark):
    day = [dt.datetime(2020, 1, d) for d in range(1, 6)]
    year = dict.fromkeys(USED_COLUMNS) | {"conflict_id": 1, "year": 2000, "start_prec": 1, "start_prec2": 1, "intensity_level": 1}
    year |= {"start_date": dt.date(2000, 1, 1), "start_date2": dt.date(2000, 1, 5), "version": "1"}
    rows = [year | {"known_from": a, "known_until": b} for a, b in ((day[0], day[1]), (day[1], day[2]), (day[3], None))]
    schema = T.StructType([*(f for f in RAW_SCHEMAS["conflict_years"] if f.name in USED_COLUMNS), *(T.StructField(n, T.TimestampNTZType()) for n in ("known_from", "known_until"))])
    found = episode_history(spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)).collect()
    assert sorted((r.known_from, r.known_until) for r in found if r.known_until) == [(day[0], day[2])]
    assert [r.known_from for r in found if not r.known_until] == [day[3]]
