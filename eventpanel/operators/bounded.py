"""Broadcast a small side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be shipped whole to every task.
DEFAULT_MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows.  Beyond the bound the
    frame is returned unhinted, so the planner and adaptive execution pick a
    shuffled join from runtime statistics instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
