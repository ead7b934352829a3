"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, is written as
Parquet and read again, so that a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.llm.line_dedup import dedup_lines
from eventpanel.llm.mixing import mix_documents
from eventpanel.llm.near_duplicates import near_duplicate_groups
from eventpanel.llm.packing import pack_documents, word_vocabulary
from eventpanel.llm.quality import judge_quality
from eventpanel.sources.store import materialize
from eventpanel.sources.tables import new_run_dir, table_path


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, a hash of the whole row: never null, and the same for repeated rows alone."""
    return docs.withColumn("row_key", F.xxhash64(*docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject.  Rows without an id or with a repeated one are judged like any other."""
    keyed = _with_row_key(docs)
    kept = judge_quality(spark, keyed, id_column="row_key").where("kept").select("row_key").distinct()
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that ten different texts or more share in one of them alone; documents with nothing else left go.

    Copies of a text count once and stay alike, so that the next stage finds them whole and keeps one.
    """
    deduped = dedup_lines(spark, docs, id_column="text", keep_first=True)
    cleaned = deduped.where((F.col("n_dropped") == 0) | F.col("row.text").rlike(r"[^\x20\x09-\x0D]")).select("row.*")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id.

    One without an id stays if no other of its group has one; of repeated rows one stays.
    """
    keyed = _with_row_key(docs)
    groups = near_duplicate_groups(spark, keyed, id_column="row_key").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    firsts = keyed.select("row_key", "doc_id").distinct().join(groups, "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    return keyed.join(firsts.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights; documents of small sources come twice."""
    return mix_documents(spark, docs).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 2048."""
    return pack_documents(spark, docs, word_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), new_run_dir(spark, name.replace(" ", "_")))
    return docs
