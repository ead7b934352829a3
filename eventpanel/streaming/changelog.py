"""An idempotent changelog sink for streaming updates, read back by merging.

Structured Streaming's exactly-once file sink only appends.  Queries that
update earlier results (aggregations in update mode, upserts) instead write
each micro-batch with ``foreachBatch`` to its own ``batch_id=<n>`` folder,
overwriting that folder: a batch replayed after a restart (same id, same
input, by the checkpoint's offset log) replaces its earlier partial output
instead of adding to it.  The current table is the newest change per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.operators import top_row_per_key
from eventpanel.sources.store import path_exists

BATCH = "batch_id"


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch (optionally transformed) to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def read_changes(spark: SparkSession, path: str, schema) -> DataFrame:
    """All changes written under ``path``, with their ``batch_id``; empty if none yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("int"))
    return spark.read.schema(schema).parquet(path)


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: Sequence[str] = (BATCH,)) -> DataFrame:
    """The newest change per key (greatest ``order``), without the batch column."""
    latest = top_row_per_key(changes, list(keys), [F.col(c) for c in order], largest=True)
    return latest.drop(BATCH)
