"""Physical plans keep the work in the JVM, push filters and projections to the scans,
and never fall back to a cartesian product; jobs write only the intermediates they name."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from eventpanel import jobs
from eventpanel.plans import align, episodes, panel
from eventpanel.sources.tables import read_table
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
FOLDER = "sf0.001"


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["build_price_panel", "align_episodes", "build_event_panel", "build_news_panel", "build_news_coverage",
     "market_model_fit", "coverage_figures_check", "spike_alerts"],
)
def test_library_jobs_run_without_python_stages(spark, name):
    if name == "spike_alerts":
        from eventpanel.plans import news

        df = news.spike_alerts(news.daily_distinct_articles(read_table(spark, data_dir(FOLDER), "news_articles")))
    else:
        df = getattr(jobs, name)(spark, data_dir(FOLDER))
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text


def test_precision_filter_reaches_the_scan(spark):
    df = episodes.build_episodes(read_table(spark, data_dir(FOLDER), "conflict_years"))
    text = plan_text(df)
    assert "PushedFilters: [Or(In(start_prec, [1,2]),In(start_prec2, [1,2]))]" in text


def test_screen_scan_reads_only_needed_columns(spark):
    text = plan_text(panel.screen_companies(read_table(spark, data_dir(FOLDER), "company_screen")))
    assert "ReadSchema: struct<company_name:string,arms_share_2018:string>" in text


def test_screen_semi_join_is_pushed_below_the_feed_union(spark):
    d = data_dir(FOLDER)
    p = panel.build_price_panel(
        read_table(spark, d, "company_screen"), read_table(spark, d, "index_quotes"),
        read_table(spark, d, "quotes_domestic"), read_table(spark, d, "quotes_foreign"),
    )
    text = plan_text(p)
    assert text.count("LeftSemi") >= 2
    assert "BroadcastHashJoin LeftSemi" in text


def test_market_pairing_broadcasts_the_checked_market_list(spark):
    d = data_dir(FOLDER)
    s = jobs.Study(spark, d, "plan-test")
    text = plan_text(align.episode_market_pairs(s.episodes, s.markets))
    assert "BroadcastNestedLoopJoin" in text
    assert "CartesianProduct" not in text


def _written(run_dir: str) -> set[str]:
    return set(os.listdir(run_dir)) if os.path.isdir(run_dir) else set()


def test_study_writes_only_the_named_intermediates(spark):
    d = data_dir(FOLDER)
    shared = jobs.Study(spark, d, "write-set-test", reuse=("panel",))
    shared.fits.count()
    assert _written(shared.run_dir) == {"panel"}
    plain = jobs.Study(spark, d, "write-set-test")
    plain.fits.count()
    assert _written(plain.run_dir) == set()
    both = jobs.Study(spark, d, "write-set-test", reuse=jobs.RETURN_INPUTS)
    returns_from_written = sorted(map(tuple, both.abnormal.collect()), key=str)
    assert _written(both.run_dir) == set(jobs.RETURN_INPUTS)
    assert returns_from_written == sorted(map(tuple, plain.abnormal.collect()), key=str)
