"""Readers for the raw study tables and the shared output location.

A raw table is a folder ``<name>.parquet`` or, as the feeds are often
delivered, a folder (or file) ``<name>.csv`` of header-led comma-separated
text.  Either way it comes back with the declared schema of that table.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from eventpanel.sources.schemas import RAW_SCHEMAS
from eventpanel.sources.store import path_exists

# Options for delivered CSV feeds: a header row, double quotes escaped by
# doubling, and cell text kept as is.
RAW_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


# Tables with free text, whose quoted fields may span lines; files of the others can be split.
FREE_TEXT_TABLES = {"news_articles", "conflict_years"}

# Cells with which price feeds mark a missing value.
NULL_TOKENS = ("#N/A N/A", "#N/A")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def csv_table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` delivered as CSV text in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.csv"


def _is_csv(spark: SparkSession, data_dir: str, name: str) -> bool:
    return not path_exists(spark, table_path(data_dir, name)) and path_exists(
        spark, csv_table_path(data_dir, name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    A declared schema keeps column pruning and filter pushdown at the Parquet
    scan, and fails fast on a drifted input type.  Without a Parquet folder,
    a ``<name>.csv`` delivery is read instead (``read_csv_table``).
    """
    if _is_csv(spark, data_dir, name):
        return read_csv_table(spark, csv_table_path(data_dir, name), name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_table(
    spark: SparkSession, paths: str | list[str], name: str, null_tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Read raw table ``name`` from header-led CSV files, typed by its declared schema.

    Cells are read as text and matched to the declared columns by header
    name, not by position, so feeds whose columns come in another order or
    carry extra columns read alike.  Empty cells and any of ``null_tokens``
    become null; the rest is cast to the declared type, and text that does
    not parse fails the read (ANSI casts).  Whole numbers may be written
    ``1.0``.  Extra columns are dropped.  Files are read together with those
    that have the same header line.
    """
    first = spark.read.text(paths).where("_metadata.file_block_start = 0")
    first = first.select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    headers = first.groupBy("file").agg(F.min_by("value", "line").alias("header"))
    layouts = [r.files for r in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()]
    parts = [_read_layout(spark, files, name, null_tokens) for files in layouts]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RAW_SCHEMAS[name])


def _read_layout(spark: SparkSession, paths: str | list[str], name: str, null_tokens: Iterable[str]) -> DataFrame:
    """Read files that have the same header."""
    schema = RAW_SCHEMAS[name]
    text = spark.read.options(**RAW_CSV_OPTIONS, multiLine=name in FREE_TEXT_TABLES).csv(paths)
    missing = [f.name for f in schema if f.name not in text.columns]
    if missing:
        raise ValueError(f"table {name}: CSV header lacks " + ", ".join(missing))
    tokens = list(null_tokens)
    columns = []
    for field in schema:
        cell = F.col(f"`{field.name}`")
        if tokens:
            cell = F.when(cell.isin(*tokens), F.lit(None)).otherwise(cell)
        value = cell.cast(field.dataType)
        if isinstance(field.dataType, IntegralType):
            value = F.when(cell.rlike(r"^-?[0-9]+\.0+$"), F.split_part(cell, F.lit("."), F.lit(1)).cast(field.dataType)).otherwise(value)
        columns.append(value.alias(field.name))
    return text.select(*columns)


def check_schema(spark: SparkSession, data_dir: str, name: str, columns: Iterable[str] | None = None) -> None:
    """Raise if the stored schema of ``name`` lacks a declared column or type.

    With ``columns``, only those are checked, so that changes in unused ones do no harm.

    CSV text carries no types, so for a CSV delivery only the header names
    are checked; the types are enforced when the cells are cast.
    """
    if _is_csv(spark, data_dir, name):
        header = spark.read.options(**RAW_CSV_OPTIONS).csv(csv_table_path(data_dir, name)).columns
        stored = {c: None for c in header}
    else:
        stored = {f.name: f.dataType for f in spark.read.parquet(table_path(data_dir, name)).schema}
    problems = []
    used = set(RAW_SCHEMAS[name].names if columns is None else columns)
    for field in RAW_SCHEMAS[name]:
        if field.name not in used:
            continue
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] is not None and stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"table {name}: " + "; ".join(problems))


_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting (a test or a laptop run) gets a fresh scratch folder,
    which is then recorded as the session's checkpoint folder; a cluster
    session without it is an error, since a machine-local folder is not
    visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="eventpanel-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "eventpanel", job, uuid.uuid4().hex)
