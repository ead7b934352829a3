"""Split rows into usable ones and set-aside ones with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reason"


class Split(NamedTuple):
    """Usable rows (``table``), set-aside rows with a ``reason``, and the tagged rows both come from."""

    table: DataFrame
    set_aside: DataFrame
    tagged: DataFrame


def tag_reasons(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reason``: the name of the first check whose condition marks the row bad.

    A check's condition is true for a bad row; a null condition counts as bad,
    so a check never lets an unknown value through.  ``reason`` is null for
    usable rows.
    """
    reason = F.lit(None).cast("string")
    for name, bad in reversed(list(checks)):
        reason = F.when(F.coalesce(bad, F.lit(True)), F.lit(name)).otherwise(reason)
    return df.withColumn(REASON, reason)


def split_usable(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> Split:
    """Usable rows and set-aside rows; the set-aside rows carry a ``reason`` column.

    Both come from one tagged plan, so writing them scans the input once
    when ``tagged`` is persisted for the two writes.
    """
    tagged = tag_reasons(df, checks)
    usable = tagged.where(F.col(REASON).isNull()).drop(REASON)
    set_aside = tagged.where(F.col(REASON).isNotNull())
    return Split(usable, set_aside, tagged)
