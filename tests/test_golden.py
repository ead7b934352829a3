"""Hand-worked cases on the boundaries of each rule (10/11 days, 3/4 days, 49/50%)."""

from __future__ import annotations

import datetime as dt

from eventpanel.plans import align, episodes, news, panel
from eventpanel.sources.schemas import COMPANY_SCREEN, CONFLICT_YEARS, INDEX_QUOTES, NEWS_COVERAGE, QUOTES

D = dt.date


def years_frame(spark, rows):
    fields = ["conflict_id", "year", "intensity_level", "type_of_conflict", "start_date", "start_prec", "start_date2", "start_prec2"]
    full = []
    for r in rows:
        rec = dict(zip(fields, r))
        rec.update(location="L", side_a="A", side_b="B", territory_name=None, region="1", version="20.1")
        full.append(tuple(rec.get(f.name) for f in CONFLICT_YEARS))
    return spark.createDataFrame(full, CONFLICT_YEARS)


GOLDEN_YEARS = [
    (1, 2010, 1, 3, D(2010, 1, 2), 1, D(2010, 1, 12), 1),  # gap of exactly 10 days
    (1, 2011, 2, 4, D(2010, 1, 2), 1, D(2010, 1, 12), 1),  # continuation year, a duplicate
    (1, 2014, 2, 4, D(2010, 1, 2), 1, D(2014, 3, 3), 2),  # later episode
    (2, 2010, 2, 2, D(2010, 1, 4), 1, D(2010, 1, 15), 1),  # gap of 11 days in one year
    (3, 2010, 2, 3, D(2009, 12, 1), 2, D(2010, 1, 1), 1),  # split across years
    (4, 2010, 1, 1, D(2010, 1, 5), 5, D(2010, 1, 8), 1),  # fails the second precision filter
    (5, 2005, 1, 3, D(2005, 6, 1), 4, D(2005, 6, 1), 4),  # fails the first precision filter
    (5, 2010, 1, 3, D(2005, 6, 1), 4, D(2010, 1, 5), 1),  # first surviving episode
    (6, 2010, 1, 3, D(2010, 1, 6), 1, None, None),  # null gap
]

EXPECTED_EPISODES = {
    ("1_20100102", 0, D(2010, 1, 2), 1, 0, 0),
    ("1_20140303", 0, D(2014, 3, 3), 2, 1, 1),
    ("2_20100115", 0, D(2010, 1, 15), 1, 1, 1),
    ("3_20100101", 0, D(2010, 1, 1), 1, 1, 0),
    ("5_20100105", 0, D(2010, 1, 5), 1, 0, 0),
    ("2_20100104", 1, D(2010, 1, 4), 1, 1, 1),
    ("3_20091201", 1, D(2009, 12, 1), 2, 0, 0),
}


def golden_episodes(spark):
    return episodes.build_episodes(years_frame(spark, GOLDEN_YEARS))


def test_episodes_golden(spark):
    got = golden_episodes(spark).select(
        "conflict_episode_id", "zero_episode", "start_date3", "start_prec3",
        "high_intensity_start", "type_start_international",
    ).collect()
    assert len(got) == len(EXPECTED_EPISODES)
    assert {tuple(r) for r in got} == EXPECTED_EPISODES


def test_negative_gap_uses_first_death_and_adds_no_zero_row(spark):
    df = years_frame(spark, [(7, 2010, 1, 3, D(2010, 2, 1), 1, D(2010, 1, 20), 1)])
    got = episodes.build_episodes(df).select("zero_episode", "start_date3").collect()
    assert [tuple(r) for r in got] == [(0, D(2010, 2, 1))]


def test_unknown_type_code_gives_null_flag(spark):
    df = years_frame(spark, [(8, 2010, 3, 9, D(2010, 1, 1), 1, D(2010, 1, 2), 1)])
    row = episodes.build_episodes(df).first()
    assert row.type_start_international is None
    assert row.high_intensity_start is None


def quote_rows(rows):
    out = []
    for r in rows:
        rec = dict(zip(["Dates", "PX_LAST", "BOOK_VAL_PER_SH", "PX_TO_BOOK_RATIO", "CUR_MKT_CAP", "company_name", "country"], r))
        rec.update(company_ticker=f"T-{rec['company_name']}", otc=0)
        out.append(tuple(rec[f.name] for f in QUOTES))
    return out


def golden_panel_inputs(spark):
    screen = spark.createDataFrame(
        [(None, None, name, None, None, None, share, None) for name, share in
         [("Alpha", "50"), ("Beta", "49"), ("Gamma", "90"), ("Gamma", "90"), ("Delta", ". .")]],
        COMPANY_SCREEN,
    )
    us = spark.createDataFrame(quote_rows([
        ("04.01.2010", 10.0, 5.0, 2.0, 100.0, "Alpha", "US"),
        ("05.01.2010", None, 5.0, None, None, "Alpha", "US"),
        ("06.01.2010", None, None, None, None, "Alpha", "US"),
        ("#NAME?", 9.5, 5.0, 1.9, 95.0, "Alpha", "US"),
        ("7.1.2010", 11.0, 5.0, 2.2, 110.0, "Alpha", "US"),
        ("02.01.2010", 3.0, 1.0, 3.0, 30.0, "Beta", "US"),
    ]), QUOTES)
    # The second feed arrives with its columns in another order.
    other = spark.createDataFrame(quote_rows([
        ("05.01.2010", 20.0, 4.0, 5.0, 200.0, "Gamma", "UK"),
        (None, 21.5, 4.0, 5.4, 215.0, "Gamma", "UK"),
        ("05.01.2010", 7.0, 7.0, 1.0, 70.0, "Delta", "UK"),
    ]), QUOTES).select("company_name", "country", "Dates", "PX_LAST", "BOOK_VAL_PER_SH", "PX_TO_BOOK_RATIO", "CUR_MKT_CAP", "company_ticker", "otc")
    index = spark.createDataFrame(
        [("04.01.2010", 1000.0, "IUS", "US"), ("05.01.2010", 1001.5, "IUS", "US"),
         ("15.01.2010", None, "IUS", "US"), ("05.01.2010", 500.0, "IUK", "UK")],
        INDEX_QUOTES,
    )
    return screen, us, other, index


def test_panel_golden(spark):
    screen, us, other, index = golden_panel_inputs(spark)
    p = panel.build_price_panel(screen, index, us, other)
    got = {tuple(r) for r in p.select("trading_date", "company_name", "country", "company_price", "index_price").collect()}
    assert got == {
        (D(2010, 1, 5), "Gamma", "UK", 20.0, 500.0),
        (D(2010, 1, 4), "Alpha", "US", 10.0, 1000.0),
        (D(2010, 1, 5), "Alpha", "US", None, 1001.5),
        (D(2010, 1, 7), "Alpha", "US", 11.0, None),
    }
    assert p.count() == 4


def golden_aligned(spark):
    screen, us, other, index = golden_panel_inputs(spark)
    p = panel.build_price_panel(screen, index, us, other)
    cal = panel.trading_calendar(panel.clean_indices(index), p)
    return p, align.align_episodes(golden_episodes(spark), align.panel_markets(p), cal)


def test_calendar_excludes_screened_out_days(spark):
    screen, us, other, index = golden_panel_inputs(spark)
    p = panel.build_price_panel(screen, index, us, other)
    cal = {tuple(r) for r in panel.trading_calendar(panel.clean_indices(index), p).collect()}
    assert cal == {("US", D(2010, 1, d)) for d in (4, 5, 7, 15)} | {("UK", D(2010, 1, 5))}


def test_alignment_golden(spark):
    _, aligned = golden_aligned(spark)
    got = {tuple(r) for r in aligned.select("conflict_episode_id", "country", "start_trading_date", "difference_dates").collect()}
    assert got == {
        ("1_20100102", "US", D(2010, 1, 4), 2), ("1_20100102", "UK", D(2010, 1, 5), 3),
        ("1_20140303", "US", None, None), ("1_20140303", "UK", None, None),
        ("2_20100115", "US", D(2010, 1, 15), 0), ("2_20100115", "UK", None, None),
        ("3_20100101", "US", D(2010, 1, 4), 3), ("3_20100101", "UK", None, 4),
        ("5_20100105", "US", D(2010, 1, 5), 0), ("5_20100105", "UK", D(2010, 1, 5), 0),
        ("2_20100104", "US", D(2010, 1, 4), 0), ("2_20100104", "UK", D(2010, 1, 5), 1),
        ("3_20091201", "US", None, 34), ("3_20091201", "UK", None, 35),
    }


def test_event_panel_golden(spark):
    p, aligned = golden_aligned(spark)
    ev = align.event_panel(p, aligned)
    got = sorted(
        (tuple(r) for r in ev.select("trading_date", "company_name", "conflict_episode_id", "difference_dates", "official_start").collect()),
        key=str,
    )
    assert got == sorted([
        (D(2010, 1, 5), "Gamma", "1_20100102", 3, 1), (D(2010, 1, 5), "Gamma", "5_20100105", 0, 1),
        (D(2010, 1, 5), "Gamma", "2_20100104", 1, 1), (D(2010, 1, 4), "Alpha", "1_20100102", 2, 1),
        (D(2010, 1, 4), "Alpha", "3_20100101", 3, 1), (D(2010, 1, 4), "Alpha", "2_20100104", 0, 1),
        (D(2010, 1, 5), "Alpha", "5_20100105", 0, 1), (D(2010, 1, 7), "Alpha", None, None, None),
    ], key=str)


def test_pairing_is_a_true_product(spark):
    eps = years_frame(spark, [(i, 2010, 1, 3, D(2010, 1, i), 1, D(2010, 1, i), 1) for i in range(1, 5)])
    markets = spark.createDataFrame([("US",), ("UK",)], "country string")
    pairs = align.episode_market_pairs(episodes.build_episodes(eps), markets)
    assert pairs.select("conflict_episode_id", "country").distinct().count() == 8
    assert pairs.count() == 8


def test_null_country_matches_null_country_and_index_fanout(spark):
    quotes = spark.createDataFrame(
        [(D(2010, 1, 4), "T", "N", 0, 1.0, None, None, None), (D(2010, 1, 4), "U", "M", 0, 2.0, None, None, "US")],
        "trading_date date, company_ticker string, company_name string, otc int, company_price double, "
        "company_price_to_book double, company_market_cap double, country string",
    )
    idx = spark.createDataFrame(
        [(D(2010, 1, 4), "I0", 5.0, None), (D(2010, 1, 4), "I1", 6.0, "US"), (D(2010, 1, 4), "I2", 7.0, "US")],
        "trading_date date, index_name string, index_price double, country string",
    )
    got = sorted((r.company_ticker, r.index_name) for r in panel.build_panel(quotes, idx).collect())
    assert got == [("T", "I0"), ("U", "I1"), ("U", "I2")]


def coverage_frame(spark, rows):
    out = []
    for date, eid, n in rows:
        rec = {f.name: None for f in NEWS_COVERAGE}
        rec.update(date=date, conflict_episode_id=eid, conflict_id=int(eid.split("_")[0]), start_date3=D(2010, 1, 5), media_coverage=n)
        out.append(tuple(rec[f.name] for f in NEWS_COVERAGE))
    return spark.createDataFrame(out, NEWS_COVERAGE)


def test_news_panel_golden(spark):
    screen, us, other, index = golden_panel_inputs(spark)
    p = panel.build_price_panel(screen, index, us, other)
    cov = coverage_frame(spark, [(D(2010, 1, 2), "1_20100102", 9), (D(2010, 1, 5), "1_20100102", 4), (D(2010, 1, 5), "5_20100105", 7)])
    got = sorted(
        (tuple(r) for r in news.news_panel(p, cov).select("trading_date", "company_name", "conflict_episode_id_news", "media_coverage").collect()),
        key=str,
    )
    assert got == sorted([
        (D(2010, 1, 5), "Gamma", "1_20100102", 4), (D(2010, 1, 5), "Gamma", "5_20100105", 7),
        (D(2010, 1, 4), "Alpha", None, None), (D(2010, 1, 5), "Alpha", "1_20100102", 4),
        (D(2010, 1, 5), "Alpha", "5_20100105", 7), (D(2010, 1, 7), "Alpha", None, None),
    ], key=str)


def test_coverage_rules_and_flags(spark):
    # Counts 0, 2, 4 before the onset: mean 2, sd 2; the tested day has 5.
    daily = spark.createDataFrame(
        [("e", -3, 0), ("e", -2, 2), ("e", -1, 4), ("e", 0, 5), ("e", 1, 0), ("e", 2, 0), ("e", 3, 0)],
        "conflict_episode_id string, offset int, media_coverage bigint",
    )
    base = news.coverage_baselines(daily, window_days=3).first()
    assert base.mean_before == 2.0 and base.sd_before == 2.0
    row = (
        spark.createDataFrame([(5, base.mean_before, base.sd_before, 0.0, 0.0)],
                              "media_coverage bigint, mean_before double, sd_before double, mean_after double, sd_after double")
        .withColumns(news.spike_columns())
        .first()
    )
    assert [row.rule_before1_3, row.rule_before1_5, row.rule_before1_8, row.rule_before2_0] == [4.6, 5.0, 5.6, 6.0]
    assert [row.unofficial_before1_3, row.unofficial_before1_5, row.unofficial_before1_8, row.unofficial_before2_0] == [1, 0, 0, 0]
