"""A Spark session configured for the study jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC day boundaries, adaptive execution (runtime
# join strategy, partition coalescing and skew splitting) and no web UI.
STUDY_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def study_session(master: str | None = None, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Build (or get) a session with the study settings; extra settings override them."""
    builder = SparkSession.builder.appName("eventpanel")
    if master:
        builder = builder.master(master)
    settings = dict(STUDY_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
