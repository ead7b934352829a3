"""Generic DataFrame operators the study plans are built from."""

from eventpanel.operators.asof import asof_forward, next_date_lookup
from eventpanel.operators.bounded import broadcast_if_small
from eventpanel.operators.components import connected_components
from eventpanel.operators.dedup import top_row_per_key
from eventpanel.operators.islands import island_ids
from eventpanel.operators.quarantine import Split, split_usable, tag_reasons

__all__ = [
    "Split",
    "asof_forward",
    "broadcast_if_small",
    "connected_components",
    "island_ids",
    "next_date_lookup",
    "split_usable",
    "tag_reasons",
    "top_row_per_key",
]
