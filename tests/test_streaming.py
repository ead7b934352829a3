"""Stream jobs reach the batch result, across restarts and in any arrival split."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from eventpanel.plans import news
from eventpanel.sources.schemas import NEWS_ARTICLES
from eventpanel.streaming import articles

T0 = dt.datetime(2023, 5, 1, 8, 0)


def deliveries():
    """Made-up deliveries: repeats, corrections, late arrivals, untagged rows, odd languages."""
    rng = random.Random(9)
    rows = []
    for i in range(120):
        pub = T0 + dt.timedelta(hours=rng.randrange(0, 24 * 20))
        conflict = rng.choice([1, 2, 3, None])
        lang = rng.choice(["en", " EN", "fr ", None, ""])
        rows.append((i, conflict, pub, pub + dt.timedelta(minutes=5), "out", lang, f"headline {i}", 100))
        if i % 7 == 0:
            rows.append(rows[-1])  # exact repeat
        if i % 11 == 0:  # correction with an edited headline
            rows.append((i, conflict, pub, pub + dt.timedelta(hours=3), "out", lang, f"Headline {i}!", 100))
        if i % 13 == 0:  # a late redelivery days afterwards
            rows.append((i, conflict, pub, pub + dt.timedelta(days=4), "out", lang, f"headline {i}", 100))
    return rows


def write_files(spark, rows, folder, parts):
    for k in range(parts):
        chunk = rows[k::parts]
        spark.createDataFrame(chunk, NEWS_ARTICLES).coalesce(1).write.parquet(os.path.join(folder, f"chunk-{len(os.listdir(folder)):03d}"))


def test_daily_counts_and_upsert_survive_a_restart(spark):
    rows = deliveries()
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    os.makedirs(source)
    write_files(spark, rows[: len(rows) // 2], source, 3)
    articles.run_daily_article_counts(spark, source, out + "/counts")
    articles.run_article_upsert(spark, source, out + "/upsert")
    # The queries stopped; more deliveries arrive and both restart from their checkpoints.
    write_files(spark, rows[len(rows) // 2:], source, 2)
    counts = articles.run_daily_article_counts(spark, source, out + "/counts")
    current = articles.run_article_upsert(spark, source, out + "/upsert")
    # A third run over no new files changes nothing.
    again = articles.run_daily_article_counts(spark, source, out + "/counts")

    batch = spark.createDataFrame(rows, NEWS_ARTICLES)
    want_counts = sorted(tuple(r) for r in news.daily_distinct_articles(batch).collect())
    assert sorted(tuple(r) for r in counts.collect()) == want_counts
    assert sorted(tuple(r) for r in again.collect()) == want_counts
    want_current = sorted(tuple(r) for r in news.current_articles(batch).collect())
    assert sorted(tuple(r) for r in current.collect()) == want_current


def test_bursts_read_no_more_of_the_merged_table_than_they_take(spark, tmp_path):
    # An article without an id, delivered twice, and one that loses its conflict, beside the made-up deliveries.
    late = T0 + dt.timedelta(days=30)
    rows = [*deliveries(), *((k, c, T0, late + dt.timedelta(hours=h), None, None, None, None) for k, c, h in ((None, 1, 0), (None, 2, 1), (1, None, 0)))]
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    os.makedirs(source)
    write_files(spark, rows, source, 4)
    current = articles.run_article_upsert(spark, source, out, files_per_batch=1, columns=articles.BURST_COLUMNS)
    assert "headline" not in current._jdf.queryExecution().executedPlan().toString()
    whole = articles.current_article_table(spark, out)
    assert whole.columns == NEWS_ARTICLES.fieldNames()
    assert sorted(current.collect(), key=str) == sorted(whole.select(current.columns).collect(), key=str)
    want = articles.coverage_bursts(news.current_articles(spark.createDataFrame(rows, NEWS_ARTICLES)))
    assert sorted(articles.coverage_bursts(current).collect()) == sorted(want.collect())


def test_ontime_counts_set_late_deliveries_aside(spark):
    rows = deliveries()
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    write_files(spark, rows, source, 4)
    got = {(r.conflict_id, r.day): (r.ontime_articles, r.late_deliveries)
           for r in articles.run_ontime_daily_counts(spark, source, os.path.join(scratch, "out")).collect()}
    want = {}
    ontime_ids = {}
    for aid, c, pub, rec, *_ in rows:
        if c is None:
            continue
        key = (c, pub.date())
        want.setdefault(key, [0, 0])
        if rec - pub <= dt.timedelta(hours=48):
            ontime_ids.setdefault(key, set()).add(aid)
        else:
            want[key][1] += 1
    for key, ids in ontime_ids.items():
        want[key][0] = len(ids)
    assert got == {k: tuple(v) for k, v in want.items()}


def test_each_spike_alert_is_emitted_once(spark):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    counts = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1) + dt.timedelta(days=k), 1) for k in range(30)] + [(1, dt.date(2020, 1, 31), 9)],
        "conflict_id long, day date, articles long",
    )
    first = articles.emit_spike_alerts(spark, counts, scratch).collect()
    assert [(r.day, r.articles) for r in first] == [(dt.date(2020, 1, 31), 9)]
    assert articles.emit_spike_alerts(spark, counts, scratch).collect() == first
    # A run that was stopped leaves a folder without a success marker.
    os.makedirs(os.path.join(scratch, "alerts", "run=2", "_temporary"))
    later = spark.createDataFrame([(1, dt.date(2020, 2, 1), 30_000_000), (2, dt.date(2020, 2, 1), 7)], counts.schema)
    again = articles.emit_spike_alerts(spark, counts.unionByName(later), scratch).collect()
    assert sorted((r.conflict_id, r.day, r.articles) for r in again) == [
        (1, dt.date(2020, 1, 31), 9), (1, dt.date(2020, 2, 1), 30_000_000), (2, dt.date(2020, 2, 1), 7),
    ]
