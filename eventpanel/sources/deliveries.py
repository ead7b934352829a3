"""Study tables from delivered spreadsheet workbooks.

Table ``workbook_deliveries`` holds one row per delivery: the file's id, the
kind of table in it, when it arrived, and the workbook itself.  A file may be
delivered again, complete or corrected; its latest delivery counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpanel.sources.schemas import RAW_SCHEMAS
from eventpanel.sources.tables import table_path
from eventpanel.sources.workbook import SOURCE_FILE, read_sheets

# For each kind of table, the sheet that holds it and the title rows above its header.
DATA_SHEETS = {
    "conflict_years": (0, 0),
    "company_screen": ("2018", 3),
    "news_coverage": ("CONTENT ANALYSIS", 0),
}

# What ``read_screen_shares`` returns, over the delivered screen as table company_screen.
SCREEN_SHARES_SQL = """
SELECT company_name, country_hq, rank_2018, arms_sales_2018,
       CASE WHEN arms_share_2018 = '. .' THEN NULL ELSE TRY_CAST(arms_share_2018 AS DOUBLE) END AS arms_share,
       total_sales_2018
FROM company_screen
"""


def latest_files(deliveries: DataFrame, kind: str) -> DataFrame:
    """The latest delivery of each file of ``kind``, once, as ``path, content``.

    The latest arrival is found without the workbooks, so only those that
    count are shuffled.
    """
    latest = deliveries.groupBy("file_id").agg(F.max("received_at").alias("received_at"))
    current = deliveries.where(F.col("kind") == kind).join(latest, ["file_id", "received_at"])
    return current.dropDuplicates(["file_id"]).select(F.col("file_name").alias("path"), "content")


def file_periods(deliveries: DataFrame, kind: str) -> DataFrame:
    """Each delivery of a file of ``kind``, once: ``path, known_from, known_until, content``.

    A delivery holds until the same file is delivered again, as whatever
    kind.  ``path`` names the delivery.
    """
    times = deliveries.select("file_id", "received_at").distinct()
    following = F.lead("received_at").over(Window.partitionBy("file_id").orderBy("received_at"))
    times = times.withColumn("known_until", following)
    chosen = deliveries.where(F.col("kind") == kind).dropDuplicates(["file_id", "received_at"]).join(times, ["file_id", "received_at"])
    path = F.concat_ws("@", "file_id", F.col("received_at").cast("string"))
    return chosen.select(path.alias("path"), F.col("received_at").alias("known_from"), "known_until", "content")


def read_delivered_periods(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """All rows of table ``kind`` ever delivered, with ``known_from`` and ``known_until`` of their delivery."""
    files = file_periods(spark.read.parquet(table_path(data_dir, "workbook_deliveries")), kind)
    sheet, title_rows = DATA_SHEETS[kind]
    rows = read_sheets(files, RAW_SCHEMAS[kind], sheet, title_rows)
    periods = files.select(F.col("path").alias(SOURCE_FILE), "known_from", "known_until")
    return rows.join(periods, SOURCE_FILE).drop(SOURCE_FILE)


def read_delivered(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """All rows of table ``kind`` in the delivered workbooks, with that table's columns and types.

    Fails if a workbook lacks the data sheet or one of the table's headers.
    """
    files = latest_files(spark.read.parquet(table_path(data_dir, "workbook_deliveries")), kind)
    sheet, title_rows = DATA_SHEETS[kind]
    return read_sheets(files, RAW_SCHEMAS[kind], sheet, title_rows).drop(SOURCE_FILE)


def read_screen_shares(spark: SparkSession, data_dir: str, null_token: str = ". .") -> DataFrame:
    """The delivered arms screen with ``arms_share`` as a number, null where it is ``null_token``."""
    share = F.col("arms_share_2018")
    return read_delivered(spark, data_dir, "company_screen").select(
        "company_name",
        "country_hq",
        "rank_2018",
        "arms_sales_2018",
        F.when(share != null_token, share.try_cast("double")).alias("arms_share"),
        "total_sales_2018",
    )
