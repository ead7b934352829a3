"""The base table of articles across stops, and lasting rises in coverage against a plain loop."""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean, stdev
from eventpanel.plans.shifts import coverage_shift_alarms
from tests.conftest import data_dir


def plain_alarms(counts: dict[dt.date, int]) -> list[tuple[dt.date, dt.date]]:
    day, last, total, start, found = min(counts), max(counts), 0.0, None, []
    while day <= last:
        before = [counts.get(day - dt.timedelta(k), 0) for k in range(1, 31)]
        start = start if total > 0 else day
        total = round(max(0.0, total + (counts.get(day, 0) - mean(before)) / max(stdev(before), 1.0) - 0.5), 6)
        if total > 5:
            found.append((day, start))
            total = 0.0
        day += dt.timedelta(1)
    return found


def test_lasting_rises_equal_a_plain_loop_and_lead_over_spikes(spark):
    rng, first = random.Random(6), dt.date(2010, 1, 1)
    series = {c: {first + dt.timedelta(k): rng.randrange(1, 4) + (3 if c == 1 and k >= 60 else 0) for k in range(120) if rng.random() < 0.8} for c in (1, 2, 3)}
    daily = spark.createDataFrame([(c, d, n) for c, days in series.items() for d, n in days.items()], "conflict_id long, day date, articles long")
    spike = first + dt.timedelta(75)
    spikes = spark.createDataFrame([(1, spike), (1, spike + dt.timedelta(9)), (9, spike)], "conflict_id long, day date")
    found = coverage_shift_alarms(daily, spikes).collect()
    assert sorted((r.conflict_id, r.alarm_date, r.shift_date) for r in found) == sorted((c, *a) for c, days in series.items() for a in plain_alarms(days))
    # The planted rise is found within days, and before the spike.
    planted = min((r for r in found if r.conflict_id == 1 and r.alarm_date >= first + dt.timedelta(60)), key=lambda r: r.alarm_date)
    assert planted.alarm_date <= first + dt.timedelta(68) and planted.spike_date == spike
    assert planted.lead_days == (spike - planted.alarm_date).days > 0
    for r in found:
        near = [s for c, s in ((1, spike), (1, spike + dt.timedelta(9))) if c == r.conflict_id and r.shift_date <= s <= r.alarm_date + dt.timedelta(30)]
        assert r.spike_date == min(near, default=None)
