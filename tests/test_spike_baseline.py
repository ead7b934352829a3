"""The trailing baseline of spike alerts moves along each conflict's days."""

from __future__ import annotations

import datetime as dt

from eventpanel.plans import news
from tests.test_growth import plan_of


def test_spike_baseline_joins_no_spread_days(spark):
    daily = spark.createDataFrame([(1, dt.date(2020, 6, 1), 9)], "conflict_id long, day date, articles long")
    plan = plan_of(news.spike_alerts(daily))
    assert "Join" not in plan and "Generate" not in plan
