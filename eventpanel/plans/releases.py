"""Newly delivered releases: the panel they give, and what they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.functions import episode_key
from eventpanel.plans.episodes import EPISODE_COLUMNS, build_episodes

# What ``with_daily_coverage`` returns, over tables event_panel and news_coverage.
DAILY_COVERAGE_SQL = """
SELECT e.*, coalesce(n.news_episodes, 0) AS news_episodes, coalesce(n.media_coverage, 0) AS media_coverage
FROM event_panel e
LEFT JOIN (
    SELECT date, count(DISTINCT conflict_episode_id) AS news_episodes,
           CAST(sum(media_coverage) AS BIGINT) AS media_coverage
    FROM (SELECT DISTINCT * FROM news_coverage)
    GROUP BY date
) n ON e.trading_date = n.date
"""

# What ``revision_impact`` returns, over the episodes and event panels of both releases.
REVISION_IMPACT_SQL = """
WITH old AS (SELECT * EXCLUDE (version) FROM current_episodes WHERE conflict_episode_id IS NOT NULL),
new AS (SELECT * EXCLUDE (version) FROM revised_episodes WHERE conflict_episode_id IS NOT NULL),
ids AS (SELECT conflict_episode_id AS id FROM old UNION SELECT conflict_episode_id FROM new),
differing AS (
    (SELECT * FROM old EXCEPT SELECT * FROM new) UNION ALL (SELECT * FROM new EXCEPT SELECT * FROM old)
)
SELECT id AS conflict_episode_id,
       CASE WHEN id NOT IN (SELECT conflict_episode_id FROM old) THEN 'added'
            WHEN id NOT IN (SELECT conflict_episode_id FROM new) THEN 'dropped'
            WHEN id IN (SELECT conflict_episode_id FROM differing) THEN 'changed'
            ELSE 'same' END AS status,
       (SELECT count(*) FROM current_panel p WHERE p.conflict_episode_id = id) AS current_rows,
       (SELECT count(*) FROM revised_panel p WHERE p.conflict_episode_id = id) AS new_rows
FROM ids
"""


def with_daily_coverage(event_panel: DataFrame, coverage: DataFrame) -> DataFrame:
    """The event panel with the episodes in the news on each day and their articles, 0 if none."""
    daily = (
        coverage.distinct()
        .groupBy(F.col("date").alias("trading_date"))
        .agg(F.countDistinct("conflict_episode_id").alias("news_episodes"), F.sum("media_coverage").alias("media_coverage"))
    )
    return event_panel.join(daily, "trading_date", "left").select(
        *event_panel.columns, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("news_episodes", "media_coverage")]
    )


def revision_impact(current: DataFrame, revised: DataFrame, current_panel: DataFrame, revised_panel: DataFrame) -> DataFrame:
    """Each episode's fate in a revised release, and its event panel rows before and after.

    An episode counts as changed if its rows differ in anything but the
    release name.  Rows of both releases are compared by grouping equal ones.
    """
    in_current, in_revised = F.col("in_current"), F.col("in_revised")

    def tagged(df: DataFrame, old: bool) -> DataFrame:
        known = df.drop("version").where(F.col("conflict_episode_id").isNotNull())
        return known.withColumn("in_current", F.lit(old)).withColumn("in_revised", F.lit(not old))

    def panel_rows(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("conflict_episode_id").isNotNull()).groupBy("conflict_episode_id").agg(F.count("*").alias(name))

    both = tagged(current, True).unionByName(tagged(revised, False))
    rows = both.groupBy(*[c for c in current.columns if c != "version"]).agg(
        F.max(in_current).alias("in_current"), F.max(in_revised).alias("in_revised")
    )
    fates = rows.groupBy("conflict_episode_id").agg(
        F.when(~F.max(in_current), "added")
        .when(~F.max(in_revised), "dropped")
        .when(F.min(in_current & in_revised), "same")
        .otherwise("changed")
        .alias("status")
    )
    return (
        fates.join(panel_rows(current_panel, "current_rows"), "conflict_episode_id", "left")
        .join(panel_rows(revised_panel, "new_rows"), "conflict_episode_id", "left")
        .fillna(0, ["current_rows", "new_rows"])
    )


def episode_history(years: DataFrame) -> DataFrame:
    """Every distinct episode row with the periods in which it was known.

    ``years`` holds conflict years with ``known_from`` and ``known_until``
    (null: still known).  A conflict's episodes depend on its own rows alone,
    so they are built anew only at the times when one of those comes or goes.
    """
    moments = years.groupBy("conflict_id").agg(
        F.array_sort(F.array_union(F.collect_set("known_from"), F.collect_set("known_until"))).alias("moments")
    )
    held = F.filter("moments", lambda t: (t >= F.col("known_from")) & (F.col("known_until").isNull() | (t < F.col("known_until"))))
    dated = years.withColumnRenamed("conflict_id", "id").join(moments, F.col("id").eqNullSafe(F.col("conflict_id")))
    # To build_episodes, a conflict at each time is a conflict of its own.
    dated = dated.select("*", F.explode(held).alias("moment")).withColumn("conflict_id", F.struct("id", "moment", "moments"))
    known = build_episodes(dated).select("conflict_id.moment", "conflict_id.moments", "*").withColumn("conflict_id", F.col("conflict_id.id"))
    known = known.withColumn("conflict_episode_id", episode_key("conflict_id", "start_date3")).distinct()
    known = known.withColumn("place", F.array_position("moments", F.col("moment")))
    # Rows known at consecutive times have the same difference between time and rank.
    rank = F.row_number().over(Window.partitionBy(*EPISODE_COLUMNS).orderBy("place"))
    periods = known.withColumn("run", F.col("place") - rank).groupBy(*EPISODE_COLUMNS, "run", "moments")
    return periods.agg(F.min("moment").alias("known_from"), F.max("place").alias("last")).select(
        *EPISODE_COLUMNS, "known_from", F.get("moments", F.col("last").cast("int")).alias("known_until")
    )
