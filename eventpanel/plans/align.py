"""Roll episodes forward to each market's next trading day and join them to the panel.

Every episode applies to every market of the panel, so the aligned table is
the product of episodes and panel markets by definition.  The market list is
a dimension bounded by the number of exchanges; it is broadcast only after
its size is checked, and the product is built without any shuffle of the
episodes.  The next-trading-day search is the forward as-of join, whose
window partitions are bounded by each market's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.functions import split_parts
from eventpanel.operators import asof_forward, broadcast_if_small, island_ids
from eventpanel.sources.schemas import ALIGNED_COLUMNS, PANEL_COLUMNS

# Markets a study may span before the pairing stops broadcasting the list.
MAX_BROADCAST_MARKETS = 10_000


def panel_markets(panel: DataFrame) -> DataFrame:
    """Distinct non-null markets of the panel."""
    return panel.select("country").where(F.col("country").isNotNull()).distinct()


def episode_market_pairs(episodes: DataFrame, markets: DataFrame) -> DataFrame:
    """Every episode row paired with every market (the pairing the study defines).

    The market list is broadcast when at most ``MAX_BROADCAST_MARKETS`` rows;
    beyond that the planner chooses the product strategy.
    """
    return episodes.crossJoin(broadcast_if_small(markets, MAX_BROADCAST_MARKETS))


def align_episodes(
    episodes: DataFrame,
    markets: DataFrame,
    calendar: DataFrame,
    tolerance_days: int = 3,
) -> DataFrame:
    """Each episode's first trading day on or after its onset in each market.

    ``difference_dates`` is that day minus the onset in days;
    ``start_trading_date`` is nulled when the gap exceeds ``tolerance_days``
    while the gap stays.  With no later trading day, or no onset, both are
    null.  The next trading day is looked up once for each market and onset
    day, however many episodes share it.
    """
    aligned = asof_forward(
        episode_market_pairs(episodes, markets),
        calendar,
        by="country",
        event_date="start_date3",
        calendar_date="trading_date",
        out_date="start_trading_date",
        out_gap="difference_dates",
        tolerance_days=tolerance_days,
        keys=episode_market_pairs(episodes.select("start_date3").distinct(), markets),
    )
    return aligned.select(*ALIGNED_COLUMNS)


def event_panel(panel: DataFrame, aligned: DataFrame) -> DataFrame:
    """Every panel row with each episode landing on its market's trading day.

    A panel row appears once per matching aligned row, or once with null
    episode columns; null countries never match.  The landed episodes are a
    small table keyed by ``(start_trading_date, country)``; the panel is not
    reordered.
    """
    landed = aligned.where(F.col("start_trading_date").isNotNull()).select(
        F.col("start_trading_date").alias("__landed_date"),
        F.col("country").alias("__landed_country"),
        *[c for c in ALIGNED_COLUMNS if c not in ("start_trading_date", "country")],
    )
    joined = panel.join(
        landed,
        (panel["trading_date"] == landed["__landed_date"]) & (panel["country"] == landed["__landed_country"]),
        "left",
    )
    episode_cols = [c for c in ALIGNED_COLUMNS if c not in ("start_trading_date", "country")]
    return joined.select(*PANEL_COLUMNS, *episode_cols)


def onset_rollover_stats(aligned: DataFrame) -> DataFrame:
    """Aligned rows per market and outcome: same_day, rolled, beyond or none."""
    gap = F.col("difference_dates")
    outcome = (
        F.when(gap.isNull(), F.lit("none"))
        .when(gap == 0, F.lit("same_day"))
        .when(gap.between(1, 3), F.lit("rolled"))
        .when(gap > 3, F.lit("beyond"))
    )
    return aligned.groupBy("country", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("episodes"))


def episodes_per_market_year(aligned: DataFrame) -> DataFrame:
    """Landed onsets per market and year, split by type, intensity and zero rows."""
    return (
        aligned.where(F.col("start_trading_date").isNotNull())
        .groupBy("country", F.year("start_trading_date").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("onsets"),
            F.count(F.when(F.col("type_start_international") == 1, 1)).alias("international"),
            F.count(F.when(F.col("high_intensity_start") == 1, 1)).alias("high_intensity"),
            F.count(F.when(F.col("zero_episode") == 1, 1)).alias("zero_rows"),
        )
    )


def episodes_in_home_market(aligned: DataFrame) -> DataFrame:
    """Aligned rows whose market is named among the parts of the conflict's location."""
    return aligned.where(F.array_contains(split_parts("location"), F.col("country"))).select(
        "conflict_episode_id",
        "zero_episode",
        "country",
        "location",
        "start_date3",
        "start_trading_date",
        "difference_dates",
    )


def overlapping_event_clusters(aligned: DataFrame, link_days: int = 30) -> DataFrame:
    """Chains of a market's event days lying at most ``link_days`` apart.

    Event days are distinct per market, so each window partition holds at
    most one row per calendar day of the span.
    """
    landed = aligned.where(F.col("start_trading_date").isNotNull())
    per_day = landed.groupBy("country", F.col("start_trading_date").alias("day")).agg(
        F.count(F.lit(1)).alias("episodes")
    )
    clustered = island_ids(
        per_day,
        ["country"],
        "day",
        lambda prev, cur: F.datediff(cur, prev) > link_days,
        out="cluster",
    )
    return clustered.groupBy("country", "cluster").agg(
        F.min("day").alias("cluster_start"),
        F.max("day").alias("cluster_end"),
        F.count(F.lit(1)).alias("event_days"),
        F.sum("episodes").alias("episodes"),
    ).drop("cluster")


def company_event_counts(events: DataFrame) -> DataFrame:
    """Per ticker: panel days, days with an episode, episodes and international episodes."""
    has_episode = F.col("conflict_episode_id").isNotNull()
    return events.groupBy("company_ticker").agg(
        F.count_distinct("trading_date").alias("panel_days"),
        F.count_distinct(F.when(has_episode, F.col("trading_date"))).alias("event_days"),
        F.count_distinct("conflict_episode_id").alias("episodes"),
        F.count_distinct(
            F.when(F.col("type_start_international") == 1, F.col("conflict_episode_id"))
        ).alias("international"),
    )


def confounded_events(stretches: DataFrame, groups: DataFrame, longest: int = 21) -> DataFrame:
    """Pairs of episodes whose event windows share days for the same company, each pair once.

    ``stretches`` are the windows of ``groups`` of episodes with the same
    onset days (``window_stretches``), each of at most ``longest`` days.
    What two groups share is worked out once and only then repeated for
    their episodes, so that a pair costs no more than its row.
    """
    near = Window.partitionBy("company_ticker").orderBy("opens").rangeBetween(1 - longest, 0)
    earlier = F.collect_list(F.struct(F.col("onsets").alias("onsets_1"), F.col("opens").alias("opens_1"), F.col("closes").alias("closes_1"), F.col("last_day").alias("last_day_1")))
    met = (
        stretches.withColumn("earlier", earlier.over(near))
        .select("company_ticker", "onsets", "opens", "closes", "first_day", "last_day", F.inline("earlier"))
        .where("closes_1 >= opens and (opens_1 < opens or onsets_1 <= onsets)")
    )
    shared = met.groupBy("company_ticker", F.least("onsets_1", "onsets").alias("group_1"), F.greatest("onsets_1", "onsets").alias("group_2")).agg(
        F.sum(F.least("closes_1", "closes") - F.col("opens") + 1).alias("shared_days"),
        F.min("first_day").alias("first_shared_day"),
        F.max(F.least("last_day_1", "last_day")).alias("last_shared_day"),
    )
    listed = F.transform("members", lambda m: F.struct(m["conflict_episode_id"], F.substring_index(m["conflict_episode_id"], "_", 1)))
    side = lambda n: broadcast_if_small(groups.select(F.col("onsets").alias(f"group_{n}"), listed.alias(f"members_{n}")))
    both = shared.join(side(1), "group_1").join(side(2), "group_2")
    pairs = both.select("*", F.inline("members_1").alias("a", "conflict_a")).select("*", F.inline("members_2").alias("b", "conflict_b"))
    return pairs.where("group_1 < group_2 or a < b").select(
        "company_ticker",
        F.least("a", "b").alias("episode_1"),
        F.greatest("a", "b").alias("episode_2"),
        "shared_days",
        "first_shared_day",
        "last_shared_day",
        (F.col("conflict_a") == F.col("conflict_b")).alias("same_conflict"),
    )
