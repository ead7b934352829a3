"""Streaming jobs over the article feed.

The feed is read with ``readStream`` from a folder of delivery files.  Each
job keeps its progress (source offsets and operator state) in a checkpoint
folder; its output is either an exactly-once file sink (append-only
results) or the idempotent changelog of ``eventpanel.streaming.changelog``
(results that late deliveries update).  No watermark drops data: the
contracts count late deliveries however late they arrive, so deduplication
state is kept per key (use the RocksDB state store provider on a cluster).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventpanel.plans import news
from eventpanel.sources.store import path_exists
from eventpanel.sources.schemas import NEWS_ARTICLES
from eventpanel.streaming.changelog import batch_writer, latest_per_key, read_changes


def read_article_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Deliveries arriving as Parquet files in ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(NEWS_ARTICLES).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# --- distinct articles per conflict and day ---------------------------------

COUNT_SCHEMA = "conflict_id bigint, day date, articles bigint, batch_id int"


def start_daily_article_counts(deliveries: DataFrame, out_dir: str, checkpoint_dir: str):
    """Start the running count of distinct articles per conflict and publication day.

    Deliveries are deduplicated on ``(conflict_id, day, article_id)`` in
    operator state, so repeats and corrections count once and a late
    delivery updates its day's count; updated counts go to the changelog.
    """
    counts = (
        deliveries.where(F.col("conflict_id").isNotNull())
        .select("conflict_id", F.to_date("published_at").alias("day"), "article_id")
        .dropDuplicates(["conflict_id", "day", "article_id"])
        .groupBy("conflict_id", "day")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(f"{out_dir}/changes"))
        .start()
    )


def daily_article_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts: the newest change per ``(conflict_id, day)``."""
    return latest_per_key(read_changes(spark, f"{out_dir}/changes", COUNT_SCHEMA), ["conflict_id", "day"])


def run_daily_article_counts(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every delivery now in ``source_dir`` and return the current counts."""
    stream = read_article_stream(spark, source_dir, files_per_batch)
    _run(start_daily_article_counts(stream, out_dir, f"{out_dir}/_checkpoint"))
    return daily_article_counts_table(spark, out_dir)


ALERT_SCHEMA = "conflict_id bigint, day date, articles bigint, baseline_mean double, baseline_sd double"


def emit_spike_alerts(spark: SparkSession, counts: DataFrame, out_dir: str) -> DataFrame:
    """Write the spike alerts that are due and not yet written; return all written ones.

    Every call adds a folder ``alerts/run=<n>``.  One that a stop left
    unfinished has no success marker and is passed over, so its alerts are
    written by the next call, and each alert is emitted once.
    """
    finished, run = [], 0
    while path_exists(spark, f"{out_dir}/alerts/run={run}"):
        if path_exists(spark, f"{out_dir}/alerts/run={run}/_SUCCESS"):
            finished.append(f"{out_dir}/alerts/run={run}")
        run += 1
    due = news.spike_alerts(counts)
    if finished:
        written = spark.read.schema(ALERT_SCHEMA).parquet(*finished)
        due = due.join(written.select("conflict_id", "day"), ["conflict_id", "day"], "left_anti")
    due.write.mode("errorifexists").parquet(f"{out_dir}/alerts/run={run}")
    return spark.read.schema(ALERT_SCHEMA).parquet(*finished, f"{out_dir}/alerts/run={run}")


# --- current article per id (upsert) --------------------------------------

ARTICLE_CHANGE_SCHEMA = T.StructType(NEWS_ARTICLES.fields + [T.StructField("batch_id", T.IntegerType())])


def _latest_in_batch(batch: DataFrame) -> DataFrame:
    return news.current_articles(batch)


def start_article_upsert(deliveries: DataFrame, out_dir: str, checkpoint_dir: str):
    """Start merging deliveries into the current-article table keyed by ``article_id``.

    Each micro-batch is first reduced to its latest delivery per article,
    then written to the changelog; the table keeps, per article, the change
    with the latest ``received_at``.
    """
    return (
        deliveries.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(f"{out_dir}/changes", _latest_in_batch))
        .start()
    )


def current_article_table(spark: SparkSession, out_dir: str, *columns: str) -> DataFrame:
    """The merged table: per article, the delivery with the latest ``received_at``.

    With ``columns``, only these are read and shuffled beside ``article_id`` and ``received_at``.
    """
    kept = [c for c in NEWS_ARTICLES.fieldNames() if not columns or c in ("article_id", "received_at", *columns)]
    changes = read_changes(spark, f"{out_dir}/changes", ARTICLE_CHANGE_SCHEMA).select(*kept, "batch_id")
    return latest_per_key(changes, ["article_id"], ["received_at", "batch_id"])


def run_article_upsert(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None, columns: Sequence[str] = ()
) -> DataFrame:
    """Process every delivery now in ``source_dir`` and return the merged table, or some ``columns`` of it."""
    stream = read_article_stream(spark, source_dir, files_per_batch)
    _run(start_article_upsert(stream, out_dir, f"{out_dir}/_checkpoint"))
    return current_article_table(spark, out_dir, *columns)


# What bursts take of an article beside its id.
BURST_COLUMNS = ("conflict_id", "published_at")


def coverage_bursts(current: DataFrame, gap_hours: int = 48) -> DataFrame:
    """Bursts of a conflict's articles separated by more than ``gap_hours`` without publication.

    A gap over 48 hours can only open between two different days, so the
    articles are first reduced to one row per conflict and publication day
    (first and last timestamp, articles); the burst chaining then runs on
    those day rows, whose number per conflict is bounded by the date span.
    """
    per_day = (
        current.where(F.col("conflict_id").isNotNull())
        .groupBy("conflict_id", F.to_date("published_at").alias("day"))
        .agg(
            F.min("published_at").alias("first_at"),
            F.max("published_at").alias("last_at"),
            F.count_distinct("article_id").alias("articles"),
        )
    )
    # Compare each day's first article with the previous article day's last one.
    w = Window.partitionBy("conflict_id").orderBy("day")
    with_prev = per_day.withColumn("prev_last", F.lag("last_at").over(w))
    gap = F.col("first_at") > F.col("prev_last") + F.expr(f"INTERVAL {gap_hours} HOURS")
    numbered = with_prev.withColumn("__new", F.when(F.col("prev_last").isNull() | gap, 1).otherwise(0))
    numbered = numbered.withColumn(
        "burst", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("conflict_id", "burst").agg(
        F.min("first_at").alias("burst_start"),
        F.max("last_at").alias("burst_end"),
        F.sum("articles").alias("articles"),
    ).drop("burst")


# --- on-time counts with late deliveries set aside --------------------------

LATE_SCHEMA = NEWS_ARTICLES


def _is_on_time(hours: int):
    return F.col("received_at") <= F.col("published_at") + F.expr(f"INTERVAL {hours} HOURS")


def start_ontime_counts(deliveries: DataFrame, out_dir: str, checkpoint_dir: str, hours: int = 48):
    """Start counting distinct on-time articles per conflict and day (changelog sink)."""
    ontime = (
        deliveries.where(F.col("conflict_id").isNotNull() & _is_on_time(hours))
        .select("conflict_id", F.to_date("published_at").alias("day"), "article_id")
        .dropDuplicates(["conflict_id", "day", "article_id"])
        .groupBy("conflict_id", "day")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    return (
        ontime.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(f"{out_dir}/ontime_changes"))
        .start()
    )


def start_late_deliveries(deliveries: DataFrame, out_dir: str, checkpoint_dir: str, hours: int = 48):
    """Start writing late tagged deliveries to their own table (exactly-once file sink)."""
    late = deliveries.where(F.col("conflict_id").isNotNull() & ~_is_on_time(hours))
    return (
        late.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", f"{out_dir}/late")
        .outputMode("append")
        .start()
    )


def ontime_daily_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per (conflict, day) with any tagged delivery: on-time articles and late deliveries."""
    ontime = latest_per_key(
        read_changes(spark, f"{out_dir}/ontime_changes", COUNT_SCHEMA), ["conflict_id", "day"]
    ).withColumnRenamed("articles", "ontime_articles")
    late = (
        spark.read.schema(LATE_SCHEMA).parquet(f"{out_dir}/late")
        .groupBy("conflict_id", F.to_date("published_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("late_deliveries"))
    )
    return ontime.join(late, ["conflict_id", "day"], "full").select(
        "conflict_id",
        "day",
        F.coalesce("ontime_articles", F.lit(0)).cast("bigint").alias("ontime_articles"),
        F.coalesce("late_deliveries", F.lit(0)).cast("bigint").alias("late_deliveries"),
    )


def run_ontime_daily_counts(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every delivery now in ``source_dir``; return the on-time counts table."""
    for start, name in ((start_ontime_counts, "ontime"), (start_late_deliveries, "late")):
        stream = read_article_stream(spark, source_dir, files_per_batch)
        _run(start(stream, out_dir, f"{out_dir}/_checkpoint_{name}"))
    return ontime_daily_counts_table(spark, out_dir)
