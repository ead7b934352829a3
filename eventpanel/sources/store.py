"""Writing tables to the shared folder and reading them back.

Writing a reused intermediate (the panel, the aligned episodes) once and
reading it back cuts the lineage: later stages scan a columnar table instead
of recomputing from the raw feeds, and a lost executor costs a re-read, not
a recomputation from the start.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` on their file system; raise if the move fails."""
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediates that the caller itself has written in this run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def write_split(spark: SparkSession, split, path: str) -> DataFrame:
    """Write a quarantine split: usable rows to ``path/table``, set-aside rows to ``path/set_aside``.

    Both halves derive from ``split.tagged``, which is persisted for the two
    writes so the raw input is scanned once; a lost cached block is
    recomputed from its lineage.  Returns the written usable table.
    """
    split.tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(split.set_aside, f"{path}/set_aside")
        write_parquet(split.table, f"{path}/table")
    finally:
        split.tagged.unpersist()
    return spark.read.parquet(f"{path}/table")
