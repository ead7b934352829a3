"""Operators against brute-force versions on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventpanel.operators import asof_forward, connected_components, top_row_per_key
from eventpanel.plans import news, returns
from eventpanel.streaming.articles import coverage_bursts

D = dt.date


def test_asof_forward_matches_brute_force(spark):
    rng = random.Random(3)
    groups = ["A", "B", "C", None]
    calendar = sorted({(g, D(2020, 1, 1) + dt.timedelta(days=rng.randrange(60))) for g in groups for _ in range(15)}, key=str)
    events = [(i, rng.choice(groups + ["Z"]), None if i % 17 == 0 else D(2020, 1, 1) + dt.timedelta(days=rng.randrange(-5, 70))) for i in range(200)]
    events += events[:5]  # repeated event rows stay
    cal_df = spark.createDataFrame(calendar, "g string, day date")
    ev_df = spark.createDataFrame(events, "id int, g string, d date")
    got = sorted(
        tuple(r) for r in asof_forward(ev_df, cal_df, "g", "d", "day", "nxt", "gap", tolerance_days=3)
        .select("id", "g", "d", "nxt", "gap").collect()
    )
    want = []
    for i, g, d in events:
        later = [day for cg, day in calendar if cg == g and g is not None and d is not None and day >= d]
        nxt = min(later) if later else None
        gap = (nxt - d).days if nxt else None
        want.append((i, g, d, nxt if gap is not None and gap <= 3 else None, gap))
    assert got == sorted(want)


def test_top_row_per_key_keeps_ordering_winner_with_null_keys(spark):
    rows = [(1, None, 2001, "19.1", "x"), (1, None, 2000, "19.1", "y"), (1, None, 2000, "20.1", "z"),
            (2, D(2000, 1, 1), 1999, None, "w"), (2, D(2000, 1, 1), 1999, "1", "v")]
    df = spark.createDataFrame(rows, "k long, d date, year int, version string, payload string")
    got = top_row_per_key(df, ["k", "d"], [-F.col("year"), F.col("version")]).collect()
    assert sorted((r.k, r.payload) for r in got) == [(1, "z"), (2, "v")]
    assert top_row_per_key(df, ["k", "d"], [-F.col("year"), F.col("version")]).columns == df.columns


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    names = [f"s{i:02d}" for i in range(30)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(25)]
    got = {r.id: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in names], "id string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in names:
        comps.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in comps.values() for n in members}
    assert got == want


def test_spike_alerts_match_brute_force(spark):
    rng = random.Random(11)
    counts = {}
    for c in (1, 2):
        for k in range(120):
            if rng.random() < 0.6:
                counts[(c, D(2021, 1, 1) + dt.timedelta(days=k))] = rng.choice([1, 2, 3, 20, 40])
    df = spark.createDataFrame([(c, d, n) for (c, d), n in counts.items()], "conflict_id long, day date, articles long")
    got = {(r.conflict_id, r.day): (r.baseline_mean, r.baseline_sd) for r in news.spike_alerts(df).collect()}
    want = {}
    for (c, d), n in counts.items():
        base = [counts.get((c, d - dt.timedelta(days=k)), 0) for k in range(1, 31)]
        m = sum(base) / 30
        s = (sum((x - m) ** 2 for x in base) / 29) ** 0.5
        if n >= 5 and n > m + 2 * s + 1e-9:
            want[(c, d)] = (m, s)
    assert got.keys() == want.keys()
    for k, (m, s) in want.items():
        assert abs(got[k][0] - m) < 1e-9 and abs(got[k][1] - s) < 1e-9


def test_coverage_bursts_match_brute_force(spark):
    rng = random.Random(2)
    base = dt.datetime(2022, 3, 1)
    rows = []
    for i in range(150):
        c = rng.choice([1, 2, None])
        t = base + dt.timedelta(hours=rng.choice([0, 1, 30, 47, 48, 49, 100, 200]) + i * rng.choice([0, 1, 5]))
        rows.append((i, c, t))
    rows.append((999, 1, base + dt.timedelta(hours=48)))  # exactly 48 hours after the first article
    df = spark.createDataFrame(rows, "article_id long, conflict_id long, published_at timestamp_ntz")
    got = sorted(tuple(r) for r in coverage_bursts(df).select("conflict_id", "burst_start", "burst_end", "articles").collect())
    want = []
    for c in (1, 2):
        ts = sorted(t for _, cc, t in rows if cc == c)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > dt.timedelta(hours=48):
                want.append((c, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((c, start, prev, n))
    assert got == sorted(want)


def test_market_model_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    event_day = D(2020, 12, 31)
    days = [event_day - dt.timedelta(days=k) for k in range(31, 251)]
    x = rng.normal(0, 0.01, len(days))
    y = 0.001 + 1.5 * x + rng.normal(0, 0.002, len(days))
    company = spark.createDataFrame([("T", d, float(v)) for d, v in zip(days, y)], "company_ticker string, trading_date date, company_return double")
    index = spark.createDataFrame([("I", "US", d, float(v)) for d, v in zip(days, x)], "index_name string, country string, trading_date date, index_return double")
    events = spark.createDataFrame([("e", 0, "T", "I", "US", event_day)], "conflict_episode_id string, zero_episode int, company_ticker string, index_name string, country string, trading_date date")
    fit = returns.market_model_fit(events, company, index).first()
    beta, alpha = np.polyfit(x, y, 1)
    assert fit.n == len(days)
    assert abs(fit.beta - beta) < 1e-9 and abs(fit.alpha - alpha) < 1e-9
