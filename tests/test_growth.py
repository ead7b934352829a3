"""Steps whose work must grow with their input, not with the days or episodes that share it."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventpanel.plans import align, news, returns
from eventpanel.sources.schemas import NEWS_COVERAGE, PANEL_COLUMNS

DAY = dt.date(2020, 6, 1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_market_model_does_not_repeat_days_for_each_event(spark):
    company = spark.createDataFrame([("T", DAY, 0.1)], "company_ticker string, trading_date date, company_return double")
    index = spark.createDataFrame([("I", "US", DAY, 0.1)], "index_name string, country string, trading_date date, index_return double")
    events = spark.createDataFrame([("e", 0, "T", "I", "US", DAY)], "conflict_episode_id string, zero_episode int, company_ticker string, index_name string, country string, trading_date date")
    assert "Generate" not in plan_of(returns.market_model_fit(events, company, index))


def test_episodes_with_the_same_onset_days_form_one_group(spark):
    rows = [(e, 0, d, c, d) for e, d in (("a", DAY), ("b", DAY), ("c", DAY + dt.timedelta(1))) for c in ("US", "UK")]
    aligned = spark.createDataFrame(rows, "conflict_episode_id string, zero_episode int, start_date3 date, country string, start_trading_date date")
    groups = returns.onset_groups(aligned, "conflict_episode_id", "zero_episode")
    assert sorted(sorted(m.conflict_episode_id for m in g.members) for g in groups.collect()) == [["a", "b"], ["c"]]
    repeated = returns.for_each_episode(returns.group_landings(groups), groups)
    assert sorted((r[0], r.country, r.start_trading_date) for r in repeated.collect()) == sorted((e, c, d) for e, _, d, c, _ in rows)


def test_counted_statistics_equal_those_of_repeated_rows(spark):
    rows = spark.createDataFrame([("x", 1, 0.5), ("x", 3, 0.1), ("x", 3, 0.7), ("y", 2, 0.1), ("y", 1, 0.1)], "k string, episodes int, v double")
    found = {r.k: r for r in returns.counted_statistics(rows, ["k"], "v").collect()}
    plain = rows.withColumn("_", F.explode(F.sequence(F.lit(1), "episodes"))).groupBy("k").agg(F.count("*"), F.avg("v"), F.stddev_samp("v"))
    for k, n, mean, sd in plain.collect():
        assert found[k].pairs == n and abs(found[k]["mean"] - mean) < 1e-12 and abs(found[k].sd - sd) < 1e-12
    assert found["y"].sd == 0


def test_news_panel_keeps_rows_of_a_date_together(spark):
    panel = spark.createDataFrame([], ", ".join(f"{c} {'date' if c == 'trading_date' else 'string'}" for c in PANEL_COLUMNS))
    days = spark.createDataFrame([(DAY,)], "trading_date date").join(panel.drop("trading_date"), how="left")
    joined = news.news_panel(days, spark.createDataFrame([], NEWS_COVERAGE))
    assert "strategy=merge" in plan_of(joined)


def test_cumulative_returns_need_no_row_for_each_day(spark):
    days = [DAY + dt.timedelta(k) for k in range(30)]
    company = spark.createDataFrame([("T", d, k / 100) for k, d in enumerate(days) if k != 14], "company_ticker string, trading_date date, company_return double")
    index = spark.createDataFrame([("I", "US", d, k / 50) for k, d in enumerate(days) if k != 16], "index_name string, country string, trading_date date, index_return double")
    panel = spark.createDataFrame([("T", "I", "US", d) for d in days], "company_ticker string, index_name string, country string, trading_date date")
    fits = spark.createDataFrame([("e", 0, "T", "I", 0.1, 2.0)], "conflict_episode_id string, zero_episode int, company_ticker string, index_name string, alpha double, beta double")
    landings = spark.createDataFrame([("e", 0, "US", days[15])], "conflict_episode_id string, zero_episode int, country string, start_trading_date date")
    cars = returns.cumulative_abnormal_returns(fits, landings, panel, company, index)
    assert "Generate" not in plan_of(cars)
    abnormal = {k - 15: k / 100 - (0.1 + 2 * k / 50) for k in range(5, 26) if k not in (14, 16)}
    found = cars.first()
    for name, (first, last) in returns.CAR_SPANS.items():
        assert abs(found[name] - sum(v for k, v in abnormal.items() if first <= k <= last)) < 1e-12
    assert found.days == len(abnormal)


def test_event_windows_keep_the_rows_of_an_event_day_together(spark):
    days = [DAY + dt.timedelta(k) for k in range(3)]
    panel = spark.createDataFrame([(t, "US", d, 1.0) for t in "TU" for d in days], "company_ticker string, country string, trading_date date, company_price double")
    aligned = spark.createDataFrame([(e, 0, "US", d) for e in "ab" for d in days], "conflict_episode_id string, zero_episode int, country string, start_trading_date date")
    rows = returns.event_window_panel(aligned.repartition(5), panel, half_width=0).coalesce(1).collect()
    seen = [r.trading_date for r in rows]
    assert len(rows) == 12 and sum(a != b for a, b in zip(seen, seen[1:])) == 2
    assert [r.conflict_episode_id for r in rows] == ["a", "b"] * 6


def test_a_companys_returns_and_models_are_joined_where_they_lie(spark):
    days = [DAY + dt.timedelta(k) for k in range(60)]
    rows = [(t, "I", "US", d, 1.0 + k * (7 + len(t)) % 11, 2.0 + k * 5 % 7) for t in ("T", "UU") for k, d in enumerate(days)]
    panel = spark.createDataFrame(rows, "company_ticker string, index_name string, country string, trading_date date, company_price double, index_price double")
    landings = spark.createDataFrame([("e", 0, "US", days[50])], "conflict_episode_id string, zero_episode int, country string, start_trading_date date")
    events = panel.join(F.broadcast(landings.withColumnRenamed("start_trading_date", "trading_date")), ["country", "trading_date"])
    company, index = returns.company_daily_returns(returns.by_company(panel)), returns.index_daily_returns(panel)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fits = returns.market_model_fit(events, company, index, last_day=-5)
        cars = returns.cumulative_abnormal_returns(fits, landings, panel, company, index)
        plan = cars._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "hashpartitioning(conflict_episode_id" not in plan
        assert sorted(r.company_ticker for r in cars.collect()) == ["T", "UU"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_confounded_events_share_the_windows_of_an_onset_day(spark):
    """Windows are compared for each onset day, not for each episode, and every pair comes out as from whole windows."""
    draw = random.Random(5)
    days = [DAY + dt.timedelta(k) for k in range(90)]
    listed = {("T", "US"): 0.6, ("T", "UK"): 0.3, ("V", "UK"): 0.7, ("W", "US"): 0.9}  # T trades in two markets
    rows = [(t, c, d, 1.0) for (t, c), share in listed.items() for d in days if draw.random() < share]
    panel = spark.createDataFrame(rows, "company_ticker string, country string, trading_date date, company_price double")
    # Every third id has several onsets, so that its own windows overlap.
    onsets = [(f"{k // 2}_{k % 2}", z, draw.choice(days[::6])) for k in range(36) for z in range(1 if k % 3 else 3)]
    landings = {(c, d): min((x for _, m, x, _ in rows if m == c and x >= d), default=None) for c in ("US", "UK") for d in days}
    aligned = spark.createDataFrame(
        [(e, z, d, c, landings[c, d]) for e, z, d in onsets for c in ("US", "UK")],
        "conflict_episode_id string, zero_episode int, start_date3 date, country string, start_trading_date date",
    )

    windows = {}
    for r in returns.event_window_panel(aligned, panel).collect():
        windows.setdefault((r.company_ticker, r.conflict_episode_id), set()).add(r.trading_date)
    expected = [
        (t, a, b, len(both), min(both), max(both), a.split("_")[0] == b.split("_")[0])
        for (t, a), x in windows.items()
        for (u, b), y in windows.items()
        if t == u and a < b and (both := x & y)
    ]
    groups = returns.onset_groups(aligned, "conflict_episode_id").localCheckpoint()
    stretches = returns.window_stretches(groups, panel)
    assert sorted(map(tuple, align.confounded_events(stretches, groups).collect())) == sorted(expected)

    copies = aligned.withColumn("conflict_episode_id", F.explode(F.array("conflict_episode_id", F.concat(F.lit("9"), "conflict_episode_id"))))
    assert returns.window_stretches(returns.onset_groups(copies, "conflict_episode_id"), panel).count() == stretches.count()
