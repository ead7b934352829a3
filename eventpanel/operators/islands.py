"""Gaps and islands: chain ordered values into runs separated by large gaps."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def island_ids(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    starts_new: Callable[[Column, Column], Column],
    out: str = "island",
) -> DataFrame:
    """Number the runs of each partition in ``order_by`` order.

    ``starts_new(previous, current)`` is true where the current row opens a
    new run; the first row of a partition always does.  ``out`` is the
    running count of run starts, so rows of one run share it.  Callers first
    reduce rows to a bounded grain (distinct days or years per group), which
    keeps every window partition small however many raw rows a group has.
    """
    w = Window.partitionBy(*partition_by).orderBy(order_by)
    prev = F.lag(order_by).over(w)
    start = F.when(prev.isNull() | starts_new(prev, F.col(order_by)), 1).otherwise(0)
    running = Window.partitionBy(*partition_by).orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn("__start", start).withColumn(out, F.sum("__start").over(running)).drop(
        "__start"
    )
