"""Forward as-of join: the first calendar date on or after each event date.

Spark has no public as-of join, and an inequality join would pair every
event with every later date.  Instead the distinct ``(group, event date)``
keys are stacked with the calendar, each group is ordered by date
descending with calendar rows first on a tie, and a running minimum of the
calendar date gives, at each event key, the least calendar date on or after
it.  The result is joined back to the events on ``(group, event date)``.

A window partition holds one group's calendar days plus its distinct event
dates, so its size is bounded by the date span, not by the number of events;
the lookup table is at most groups x days rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY_DATE = "__key_date"
_CANDIDATE = "__candidate"
_IS_CAL = "__is_calendar"


def next_date_lookup(
    keys: DataFrame,
    calendar: DataFrame,
    by: str,
    key_date: str,
    calendar_date: str,
    out: str,
) -> DataFrame:
    """For each distinct ``(by, key_date)`` of ``keys``, the least calendar date >= it.

    Returns ``(by, key_date, out)``; ``out`` is null when the group's
    calendar has no such date.  Rows with a null group or date are ignored on
    both sides, so a null group never matches.
    """
    event_keys = (
        keys.select(F.col(by), F.col(key_date).alias(_KEY_DATE))
        .where(F.col(by).isNotNull() & F.col(_KEY_DATE).isNotNull())
        .distinct()
        .select(by, _KEY_DATE, F.lit(None).cast("date").alias(_CANDIDATE), F.lit(0).alias(_IS_CAL))
    )
    days = (
        calendar.select(F.col(by), F.col(calendar_date).alias(_KEY_DATE))
        .where(F.col(by).isNotNull() & F.col(_KEY_DATE).isNotNull())
        .distinct()
        .select(by, _KEY_DATE, F.col(_KEY_DATE).alias(_CANDIDATE), F.lit(1).alias(_IS_CAL))
    )
    w = (
        Window.partitionBy(by)
        .orderBy(F.col(_KEY_DATE).desc(), F.col(_IS_CAL).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        event_keys.unionByName(days)
        .withColumn(out, F.min(_CANDIDATE).over(w))
        .where(F.col(_IS_CAL) == 0)
        .select(by, F.col(_KEY_DATE).alias(key_date), out)
    )


def asof_forward(
    events: DataFrame,
    calendar: DataFrame,
    by: str,
    event_date: str,
    calendar_date: str,
    out_date: str = "next_date",
    out_gap: str = "gap_days",
    tolerance_days: int | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add to every event row the first calendar date of its group on or after its date.

    ``out_gap`` is that date minus the event date in days.  With
    ``tolerance_days`` set, ``out_date`` is nulled when the gap exceeds it
    while the gap itself stays.  With no later date, or a null event date or
    group, both are null.  Every event row is kept, repeats included.

    ``keys`` may give the events' groups and dates, if they are known before
    the events themselves are built; by default they are taken from the events.
    """
    lookup = next_date_lookup(events if keys is None else keys, calendar, by, event_date, calendar_date, out_date)
    joined = events.join(
        lookup.withColumnRenamed(by, "__lk_by").withColumnRenamed(event_date, "__lk_date"),
        (F.col(by) == F.col("__lk_by")) & (F.col(event_date) == F.col("__lk_date")),
        "left",
    ).drop("__lk_by", "__lk_date")
    gap = F.datediff(F.col(out_date), F.col(event_date))
    joined = joined.withColumn(out_gap, gap)
    if tolerance_days is not None:
        joined = joined.withColumn(
            out_date, F.when(F.col(out_gap) <= tolerance_days, F.col(out_date))
        )
    return joined
