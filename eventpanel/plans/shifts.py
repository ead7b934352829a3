"""Lasting rises in a conflict's news coverage, found from accumulated excess.

A spike rule looks at one day alone.  Here each day's excess over the trailing
month adds up, so that a moderate rise is found once it has lasted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALARM_SCHEMA = "conflict_id bigint, alarm_date date, shift_date date"


def accumulated_alarms(counts: np.ndarray, trailing_days: int, allowance: float, limit: float) -> list[tuple[int, int]]:
    """``(alarm, start)`` day numbers for one series of daily counts, before which nothing was counted.

    The sum of excesses, each ``allowance`` lower and in deviations of the
    trailing days (1 at least), never falls below 0.  Above ``limit`` it
    gives an alarm and starts again from 0.
    """
    padded = np.concatenate([np.zeros(trailing_days, np.int64), counts.astype(np.int64)])
    before = lambda x: (np.cumsum(x) - x)[trailing_days:] - np.concatenate([[0], np.cumsum(x)])[: len(counts)]
    sums, squares = before(padded), before(padded**2)
    deviation = np.sqrt((trailing_days * squares - sums**2) / (trailing_days * (trailing_days - 1)))
    excess = (counts - sums / trailing_days) / np.maximum(deviation, 1.0) - allowance
    alarms, total, start = [], 0.0, 0
    for day, more in enumerate(excess.tolist()):
        if total == 0:
            start = day
        total = round(max(0.0, total + more), 6)
        if total > limit:
            alarms.append((day, start))
            total = 0.0
    return alarms


def coverage_shift_alarms(
    daily: DataFrame, spikes: DataFrame, trailing_days: int = 30, allowance: float = 0.5, limit: float = 5.0, follow_days: int = 30
) -> DataFrame:
    """Each alarm with the day on which the rise began, and its lead over the fixed spike rule.

    ``daily`` has one row for each conflict and day with articles, and
    ``spikes`` one for each spike.  A conflict's series has one value for
    each calendar day, however many articles it has.  ``spike_date`` is the
    first spike from the rise on, up to ``follow_days`` after the alarm.
    """

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        days = pd.to_datetime(rows["day"])
        first = days.min()
        counts = np.zeros((days.max() - first).days + 1, np.int64)
        counts[(days - first).dt.days] = rows["articles"]
        alarms = np.array(accumulated_alarms(counts, trailing_days, allowance, limit), np.int64).reshape(-1, 2)
        dates = [(first + pd.to_timedelta(alarms[:, k], "D")).date for k in (0, 1)]
        return pd.DataFrame({"conflict_id": rows["conflict_id"].iloc[0], "alarm_date": dates[0], "shift_date": dates[1]})

    known = daily.where("conflict_id is not null and day is not null").select("conflict_id", "day", "articles")
    alarms = known.groupBy("conflict_id").applyInPandas(find, ALARM_SCHEMA)
    days = spikes.groupBy("conflict_id").agg(F.array_sort(F.collect_set("day")).alias("days"))
    near = F.filter("days", lambda d: (d >= F.col("shift_date")) & (d <= F.date_add("alarm_date", follow_days)))
    spike = F.get(near, F.lit(0))
    return alarms.join(days, "conflict_id", "left").select(
        "conflict_id", "alarm_date", "shift_date", spike.alias("spike_date"), F.datediff(spike, "alarm_date").alias("lead_days")
    )
