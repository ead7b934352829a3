"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents.  A document's virtual finish
time is the size its source has sent up to and with it, divided by the
source's target, so that sorting all documents by it interleaves the sources
in proportion to their targets, and the mix ends where the time reaches 1.
A source whose target exceeds its size is sent again from the start.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpanel.sources.store import materialize
from eventpanel.sources.tables import new_run_dir

#: A source's queue is summed up in so many parts, so that no task orders a whole source.
QUEUE_PARTS = 4096
#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float], budget: float, most_passes: float
) -> dict[str | None, float]:
    """Split ``budget`` by weight; no target exceeds ``most_passes`` times its source's size.

    What a full source cannot take is shared among the others by weight,
    until none is above its limit or all are full.
    """
    targets = {s: 0.0 for s in sizes}
    open_sources = {s for s in sizes if sizes[s] > 0 and weights[s] > 0}
    left = float(budget)
    while open_sources and left > 0:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total > most_passes * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / total for s in open_sources}
            break
        targets |= {s: most_passes * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def cycled_weights(sources, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> dict[str | None, float]:
    """Weights given in turn to the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def schedule_mix(
    spark: SparkSession,
    documents: DataFrame,
    weigh=cycled_weights,
    budget_share: float = 1.5,
    most_passes: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document, and when.

    ``weigh`` maps the set of sources to their weights; the mix takes
    ``budget_share`` of all words, and no source more than ``most_passes``
    times.  One row per document: its id, ``row_key`` (a hash of the row's id,
    source and text), ``size`` in words, ``source_size``, ``target``,
    ``passes`` (times it is taken), ``taken`` (words, repeats counted) and
    ``finish`` (its first virtual finish time, null if not taken).  The order
    depends on ids, texts and ``seed`` alone, so reruns agree.  A null text
    has no words and is taken on no pass.  Null sources form one source.

    The totals of the sources, as few as the weights that are set for them,
    are collected; documents are not.
    """
    rows = documents.select(
        documents[id_column].alias("id"),
        documents[source_column].cast("string").alias("source"),
        word_count(documents[text_column]).alias("size"),
        F.xxhash64(documents[id_column], documents[source_column], documents[text_column]).alias("row_key"),
    ).withColumn("turn", F.xxhash64(F.lit(seed), "row_key"))
    rows = materialize(spark, rows.withColumn("part", F.pmod("turn", F.lit(QUEUE_PARTS))), new_run_dir(spark, "schedule_mix"))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sizes = {r.source: r.size for r in parts.groupBy("source").agg(F.sum("part_size").alias("size")).collect()}
    targets = share_targets(sizes, weigh(set(sizes)), budget_share * sum(sizes.values()), most_passes)
    totals = spark.createDataFrame(
        [(s, int(sizes[s]), float(targets[s])) for s in sizes], "source string, source_size long, target double"
    )
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_size").over(before), F.lit(0))).select(
        F.col("source").alias("part_source"), F.col("part").alias("part_no"), "before"
    )
    within = Window.partitionBy("source", "part").orderBy("turn", "id").rowsBetween(Window.unboundedPreceding, 0)
    sent = (
        rows.withColumn("sent_in_part", F.sum("size").over(within))
        .join(parts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_no")))
        .join(F.broadcast(totals.withColumnRenamed("source", "known")), F.col("source").eqNullSafe(F.col("known")))
        .withColumn("sent", F.col("before") + F.col("sent_in_part"))
    )
    # A document counts as sent once half of it is, which keeps a source within half a document of its target.
    reached = F.col("sent") - F.col("size") / 2
    passes = sum(
        (F.when((F.col("size") > 0) & (reached + k * F.col("source_size") <= F.col("target")), 1).otherwise(0) for k in range(most_passes)),
        F.lit(0),
    )
    return sent.select(
        F.col("id").alias(id_column),
        "row_key",
        "size",
        "source_size",
        "target",
        passes.alias("passes"),
        (passes * F.col("size")).alias("taken"),
        F.when(passes > 0, reached / F.col("target")).alias("finish"),
    )


def mix_documents(spark: SparkSession, documents: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents' own columns, a row for each time one is taken, in mixing order.

    Options are those of ``schedule_mix``.  Rows are range-partitioned and
    sorted by virtual finish time, so the written files follow the mix.

    Rows with the same id, source and text stand one behind the other in their
    source's queue.  Where the mix ends among them, the first ones come once
    more than the others; which of them are first is left open.  To number
    them, one task reads all of them, on disk where memory ends.
    """
    keys = [options.get("id_column", "doc_id"), options.get("source_column", "source"), options.get("text_column", "text")]
    planned = schedule_mix(spark, documents, **options).where("passes > 0")
    times = F.sequence(F.lit(0), F.col("passes") - 1)
    planned = planned.select("row_key", "finish", "target", "size", "source_size", F.explode(times).alias("mix_pass")).groupBy("row_key", "mix_pass")
    # Equal rows differ only in their place in the queue: their finish times are one row's share apart.
    planned = planned.agg(
        F.count("*").alias("taken_rows"),
        F.min(F.col("finish") + F.col("mix_pass") * F.col("source_size") / F.col("target")).alias("first_time"),
        F.min(F.col("size") / F.col("target")).alias("row_time"),
    )
    own = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), F.xxhash64(*[documents[k] for k in keys]).alias("key"))
    own = own.withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1)
    taken = own.join(planned, (own["key"] == planned["row_key"]) & (F.col("place") < F.col("taken_rows")))
    ordered = taken.select("row", (F.col("first_time") + F.col("place") * F.col("row_time")).alias("mix_time"))
    return ordered.repartitionByRange("mix_time").sortWithinPartitions("mix_time").select("row.*")
