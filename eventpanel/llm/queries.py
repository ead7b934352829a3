"""Each operator applied to a folder's whole tables, reduced to one row of figures per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.llm.collocations import mine_collocations
from eventpanel.llm.hard_negatives import mine_hard_negatives, whole_steps
from eventpanel.llm.licenses import scan_licenses
from eventpanel.llm.line_dedup import dedup_lines
from eventpanel.llm.main_text import extract_main_text
from eventpanel.llm.mixing import schedule_mix
from eventpanel.llm.near_duplicates import near_duplicate_groups
from eventpanel.llm.packing import pack_documents, word_vocabulary
from eventpanel.llm.personal_data import KINDS, find_personal_data
from eventpanel.llm.quality import judge_quality
from eventpanel.llm.resharding import reshard, rewrite_affected
from eventpanel.llm.token_counts import byte_vocabulary, count_tokens
from eventpanel.sources.tables import new_run_dir, table_path

SHARDS = 16
MOST_TOKENS = 1024


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def shard_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread documents stored by source over 16 shards of nearly equal bytes, and write the shards that change."""
    documents = _documents(spark, data_dir)
    by_source = F.pmod(F.xxhash64("source"), F.lit(SHARDS))
    placed = reshard(spark, documents, by_source, [1.0] * SHARDS)
    rewrite_affected(spark, placed, f"{new_run_dir(spark, 'shard_by_bytes')}/shards")
    text_crc32 = F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32")
    return placed.select(
        "row.doc_id", "size", text_crc32, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard"
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; a checksum stands for the ids, as little-endian 32-bit numbers."""
    packed = pack_documents(spark, _documents(spark, data_dir), word_vocabulary(), as_bytes=True)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mixed = schedule_mix(spark, _documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "finish")


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten documents or more from every document."""
    kept = dedup_lines(spark, _documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", _sha256(F.col("row.text")).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, named by its least id."""
    return near_duplicate_groups(spark, _documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return extract_main_text(pages).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = find_personal_data(_documents(spark, data_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [of_kind(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("plain"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality figures and whether it is kept."""
    return judge_quality(spark, _documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1024 tokens."""
    counted = count_tokens(_documents(spark, data_dir), byte_vocabulary())
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best."""
    return mine_collocations(spark, _documents(spark, data_dir))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh has the next label, so that labels and closeness disagree."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = embeddings.select(F.col("vec_id").alias("id"), label.alias("label"), whole_steps(F.col("embedding")).alias("vector"))
    return mine_hard_negatives(spark, vectors, F.col("id") % 50 == 0)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or states."""
    found = scan_licenses(_documents(spark, data_dir))
    return found.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
