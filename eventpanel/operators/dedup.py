"""Keep one whole row per key, chosen by an ordering.

Built as a grouped ``max`` over a struct whose leading fields are the
ordering and whose trailing fields are the rest of the row.  Unlike a
``row_number`` window, the aggregate combines partially before the shuffle,
so a key holding a large share of the rows is reduced on the map side and
never lands whole in one task.  The trailing fields make the choice
deterministic when the ordering ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORDER = "__order"
_ROW = "__row"
_PICK = "__pick"


def top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    largest: bool = True,
) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the row whose ``order`` is greatest.

    With ``largest=False`` the row with the least ``order`` is kept.  Columns
    and their order are those of ``df``.
    """
    payload = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    packed = F.struct(order_struct.alias(_ORDER), F.struct(*payload).alias(_ROW))
    agg = F.max(packed) if largest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{_ROW}.{c}").alias(c) for c in payload]).select(
        *df.columns
    )
