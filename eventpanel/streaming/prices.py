"""Streaming price panel: quote feeds arrive as files; screen and indices are static.

Each feed is read with ``readStream``; usable rows are screened with a
semi-join and matched to the index closes with a stream-static left join,
then appended to the panel table through Spark's exactly-once file sink.
Unusable rows go to a set-aside table the same way.  Both sinks keep their
progress in checkpoints, so a restart writes no batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventpanel.plans import panel
from eventpanel.sources.schemas import PANEL_COLUMNS, QUOTES


def read_quote_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Quote rows arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(QUOTES).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def streaming_panel(quote_streams: list[DataFrame], screen: DataFrame, index_quotes: DataFrame):
    """``(panel_rows, set_aside_rows)`` of the streamed quotes; both are streaming frames."""
    split = panel.ingest_quotes(*quote_streams)
    cleaned = split.table.select(
        "trading_date",
        "company_ticker",
        "company_name",
        "otc",
        split.table["px_last"].alias("company_price"),
        split.table["px_to_book_ratio"].alias("company_price_to_book"),
        split.table["cur_mkt_cap"].alias("company_market_cap"),
        "country",
    )
    names = panel.screen_companies(screen).select("company_name")
    screened = cleaned.join(names, "company_name", "left_semi")
    rows = panel.build_panel(screened, panel.clean_indices(index_quotes))
    return rows.select(*PANEL_COLUMNS), split.set_aside


def run_price_panel(
    spark: SparkSession,
    source_dirs: list[str],
    screen: DataFrame,
    index_quotes: DataFrame,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process every quote file now in ``source_dirs``; return the written panel table."""
    streams = [read_quote_stream(spark, d, files_per_batch) for d in source_dirs]
    rows, set_aside = streaming_panel(streams, screen, index_quotes)
    for df, name in ((rows, "panel"), (set_aside, "set_aside")):
        query = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{out_dir}/_checkpoint_{name}")
            .option("path", f"{out_dir}/{name}")
            .outputMode("append")
            .start()
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    return spark.read.parquet(f"{out_dir}/panel")
