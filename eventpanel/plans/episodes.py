"""Conflict-year records to precisely dated conflict-episode onsets.

An episode's onset is the day it reached 25 battle deaths (``start_date2``).
For a conflict's first episode, the conflict's own first death
(``start_date``) is used instead when it lies at most ``max_gap_days``
earlier; when it lies further back, the first episode is split into two
onset rows, the extra one (``zero_episode = 1``) dated at the conflict's
start.

All steps are narrow except one shuffle on ``conflict_id`` (the keep-first
aggregate), and the per-conflict window then runs on at most one row per
kept episode of that conflict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpanel.functions import episode_key, high_intensity_flag, international_flag, split_parts
from eventpanel.operators import Split, connected_components, split_usable, top_row_per_key
from eventpanel.sources.schemas import EPISODE_COLUMNS

# The 14 columns of a conflict-year record the study uses.
USED_COLUMNS = [
    "conflict_id",
    "location",
    "side_a",
    "side_b",
    "territory_name",
    "year",
    "intensity_level",
    "type_of_conflict",
    "start_date",
    "start_prec",
    "start_date2",
    "start_prec2",
    "region",
    "version",
]

PASS_THROUGH = ["location", "side_a", "side_b", "territory_name", "region", "version"]


def precise_episode_rows(years: DataFrame, precisions: Sequence[int] = (1, 2)) -> DataFrame:
    """One row per ``(conflict_id, start_date2)`` (nulls equal) among precisely dated rows.

    A row is precise when either date precision is in ``precisions``.  Of the
    rows of one episode the one with the lowest year is kept, ties going to
    the highest version text.
    """
    precise = years.select(*USED_COLUMNS).where(
        F.col("start_prec").isin(*precisions) | F.col("start_prec2").isin(*precisions)
    )
    return top_row_per_key(
        precise,
        ["conflict_id", "start_date2"],
        [-F.col("year"), F.col("version")],
        largest=True,
    )


def _with_onset_figures(kept: DataFrame, max_gap_days: int) -> DataFrame:
    first = F.min("year").over(Window.partitionBy("conflict_id"))
    df = kept.withColumn("first_episode", first).withColumn(
        "date_diff", F.datediff("start_date2", "start_date")
    )
    is_first = F.col("year") == F.col("first_episode")
    near = is_first & (F.col("date_diff") <= max_gap_days)
    far = is_first & (F.col("date_diff") > max_gap_days)
    # No `otherwise`: a first episode with an unknown gap matches no branch.
    later = ~is_first
    return (
        df.withColumn(
            "start_date3",
            F.when(near, F.col("start_date"))
            .when(far, F.col("start_date2"))
            .when(later, F.col("start_date2")),
        )
        .withColumn(
            "start_prec3",
            F.when(near, F.col("start_prec"))
            .when(far, F.col("start_prec2"))
            .when(later, F.col("start_prec2")),
        )
        .withColumn("high_intensity_start", high_intensity_flag("intensity_level"))
        .withColumn("type_start_international", international_flag("type_of_conflict"))
        .withColumn("is_split", far)
        .where(~(is_first & F.col("date_diff").isNull()))
    )


def resolve_onsets(
    years: DataFrame, precisions: Sequence[int] = (1, 2), max_gap_days: int = 10
) -> DataFrame:
    """Each kept episode row with its onset date and precision, before zero rows are added.

    Columns: ``conflict_id, year, start_date2, first_episode, date_diff,
    start_date3, start_prec3, high_intensity_start, type_start_international``.
    ``first_episode`` is the least kept year of the conflict, so an imprecise
    true first episode hands the role to the next precise one.
    """
    onsets = _with_onset_figures(precise_episode_rows(years, precisions), max_gap_days)
    return onsets.select(
        "conflict_id",
        "year",
        "start_date2",
        "first_episode",
        "date_diff",
        "start_date3",
        "start_prec3",
        "high_intensity_start",
        "type_start_international",
    )


def _zero_row_fields() -> dict[str, Column]:
    crosses_year = F.year("start_date") != F.year("start_date2")
    return {
        "year": F.year("start_date"),
        "start_date3": F.col("start_date"),
        "start_prec3": F.col("start_prec"),
        "high_intensity_start": F.when(crosses_year, F.lit(0)).otherwise(
            F.col("high_intensity_start")
        ),
    }


def zero_episode_rows(
    years: DataFrame, precisions: Sequence[int] = (1, 2), max_gap_days: int = 10
) -> DataFrame:
    """The extra onset rows at a conflict's own start, before any precision filter.

    One per first-episode row whose 25-death day lies more than
    ``max_gap_days`` after the conflict's first death.
    """
    onsets = _with_onset_figures(precise_episode_rows(years, precisions), max_gap_days)
    z = _zero_row_fields()
    return onsets.where("is_split").select(
        "conflict_id",
        z["year"].cast("int").alias("year"),
        "start_date2",
        z["start_date3"].alias("start_date3"),
        z["start_prec3"].cast("int").alias("start_prec3"),
        z["high_intensity_start"].cast("int").alias("high_intensity_start"),
        "type_start_international",
    )


def build_episodes(
    years: DataFrame, precisions: Sequence[int] = (1, 2), max_gap_days: int = 10
) -> DataFrame:
    """The episodes table: ordinary and zero onset rows with a precise onset.

    Both kinds of row come from one pass: each onset row carries an array of
    one or two row structs that is inlined, instead of a union that would
    evaluate the upstream plan twice.
    """
    onsets = _with_onset_figures(precise_episode_rows(years, precisions), max_gap_days)
    carried = ["conflict_id", *PASS_THROUGH, "type_start_international"]
    ordinary = F.struct(
        F.lit(0).alias("zero_episode"),
        F.col("start_date3").alias("start_date3"),
        F.col("start_prec3").cast("int").alias("start_prec3"),
        F.col("high_intensity_start").cast("int").alias("high_intensity_start"),
    )
    z = _zero_row_fields()
    zero = F.struct(
        F.lit(1).alias("zero_episode"),
        z["start_date3"].alias("start_date3"),
        z["start_prec3"].cast("int").alias("start_prec3"),
        z["high_intensity_start"].cast("int").alias("high_intensity_start"),
    )
    rows = F.when(F.col("is_split"), F.array(ordinary, zero)).otherwise(F.array(ordinary))
    episodes = onsets.select(*carried, F.inline(rows)).where(F.col("start_prec3").isin(*precisions))
    return episodes.select(
        "conflict_id",
        episode_key("conflict_id", "start_date3").alias("conflict_episode_id"),
        F.col("zero_episode").cast("int").alias("zero_episode"),
        F.lit(1).cast("int").alias("official_start"),
        "start_date3",
        "start_prec3",
        "high_intensity_start",
        F.col("type_start_international").cast("int").alias("type_start_international"),
        *PASS_THROUGH,
    ).select(*EPISODE_COLUMNS)


def conflict_year_checks(first_year: int = 1946, last_year: int = 2019) -> list[tuple[str, Column]]:
    """Validity checks of a conflict-year row: (reason, condition true when bad)."""
    return [
        ("year_missing_or_out_of_range", ~F.col("year").between(first_year, last_year)),
        ("intensity_not_1_or_2", ~F.col("intensity_level").isin(1, 2)),
        ("start_prec_out_of_range", ~F.col("start_prec").between(1, 5)),
        ("start_prec2_out_of_range", ~F.col("start_prec2").between(1, 5)),
    ]


def ingest_conflict_years(years: DataFrame) -> Split:
    """The 14 used columns of valid rows, and bad rows set aside with a reason.

    Valid rows keep their values and repeats; null year, intensity or
    precision is bad.
    """
    return split_usable(years.select(*USED_COLUMNS), conflict_year_checks())


def _version_number() -> Column:
    # Release labels such as "19.1" and "20.1" compare as numbers.
    return F.col("version").try_cast("decimal(20,6)")


def current_conflict_years(years: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current, unresolved)``: one row per conflict and year from its latest release.

    Rows of the greatest version (compared as numbers) are kept and exact
    repeats collapse; a conflict-year whose kept rows still differ is
    returned whole in ``unresolved`` and not in ``current``.
    """
    cols = years.columns
    latest = F.max(_version_number()).over(Window.partitionBy("conflict_id", "year"))
    kept = (
        years.withColumn("__latest", latest)
        .where(F.col("__latest").eqNullSafe(_version_number()))
        .drop("__latest")
        .distinct()
    )
    counted = kept.withColumn(
        "__variants", F.count(F.lit(1)).over(Window.partitionBy("conflict_id", "year"))
    )
    current = counted.where(F.col("__variants") == 1).select(*cols)
    unresolved = counted.where(F.col("__variants") > 1).drop("__variants")
    return current, unresolved


def conflicting_conflict_years(years: DataFrame) -> DataFrame:
    """Conflict-years delivered more than once with different values.

    Per ``(conflict_id, year)`` whose rows are not all identical: ``rows``,
    distinct ``versions`` and distinct non-null ``intensity_values``.
    """
    return (
        years.groupBy("conflict_id", "year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*years.columns)).alias("__variants"),
            F.count_distinct("version").alias("versions"),
            F.count_distinct("intensity_level").alias("intensity_values"),
        )
        .where(F.col("__variants") > 1)
        .select("conflict_id", "year", "rows", "versions", "intensity_values")
    )


def episode_runs_from_years(years: DataFrame) -> DataFrame:
    """Runs of consecutive active years per conflict, to check episode boundaries.

    A run's rows give ``onset_dates`` (distinct non-null ``start_date2``) and
    ``ended`` (1 when a row of the run's last year has ``ep_end = 1``).
    Runs are found on the distinct years of a conflict (at most one row per
    calendar year), so the window stays small for any conflict.
    """
    per_year = years.groupBy("conflict_id", "year").agg(
        F.max(F.when(F.col("ep_end") == 1, 1).otherwise(0)).alias("ends"),
    )
    # Consecutive years share year - row_number; that difference labels a run.
    run_of_year = per_year.withColumn(
        "run_start",
        F.col("year") - F.row_number().over(Window.partitionBy("conflict_id").orderBy("year")),
    )
    runs = run_of_year.groupBy("conflict_id", "run_start").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("years"),
        F.max_by("ends", "year").cast("int").alias("ended"),
    )
    onsets = (
        years.where(F.col("start_date2").isNotNull())
        .select("conflict_id", "year", "start_date2")
        .distinct()
        .join(run_of_year.select("conflict_id", "year", "run_start"), ["conflict_id", "year"])
        .groupBy("conflict_id", "run_start")
        .agg(F.count_distinct("start_date2").alias("onset_dates"))
    )
    return (
        runs.join(onsets, ["conflict_id", "run_start"], "left")
        .select(
            "conflict_id",
            F.col("first_year").cast("int").alias("run_start"),
            F.col("run_end").cast("int").alias("run_end"),
            "years",
            F.coalesce("onset_dates", F.lit(0)).cast("bigint").alias("onset_dates"),
            "ended",
        )
    )


def episodes_by_region_year(episodes: DataFrame) -> DataFrame:
    """Dated onsets per region text and onset year, with zero and international counts."""
    return (
        episodes.where(F.col("start_date3").isNotNull())
        .groupBy("region", F.year("start_date3").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.count(F.when(F.col("zero_episode") == 1, 1)).alias("zero_rows"),
            F.count(F.when(F.col("type_start_international") == 1, 1)).alias("international"),
        )
    )


def episode_id_collisions(episodes: DataFrame) -> DataFrame:
    """Episode keys held by two or more episode rows (a null key is its own group)."""
    return (
        episodes.groupBy("conflict_episode_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("zero_episode") == 1, 1)).alias("zero_rows"),
            F.count_distinct("start_prec3").alias("precisions"),
        )
        .where(F.col("rows") >= 2)
    )


def state_conflict_components(years: DataFrame) -> DataFrame:
    """States tied together through conflicts whose location names several states.

    Per state: ``component`` (the least state name of its component, binary
    order), ``component_size`` and ``conflicts`` naming the state.  Each
    state of a location is linked to the location's first state, which
    gives the same components as linking every pair while keeping the edges
    linear in the number of parts.
    """
    named = years.select("conflict_id", "location").where(F.col("location").isNotNull()).distinct()
    named = named.where(F.size(split_parts("location")) > 0)
    parts = named.select(
        "conflict_id", "location", F.explode(F.array_distinct(split_parts("location"))).alias("state")
    )
    states = parts.select("state").distinct()
    edges = (
        parts.select("location", "state")
        .distinct()
        .join(named.select("location", F.element_at(split_parts("location"), 1).alias("anchor")).distinct(), "location")
        .select(F.col("anchor").alias("src"), F.col("state").alias("dst"))
    )
    comps = connected_components(states, edges, vertex="state")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    conflicts = parts.groupBy("state").agg(F.count_distinct("conflict_id").alias("conflicts"))
    return comps.join(sizes, "component").join(conflicts, "state").select(
        "state", "component", "component_size", "conflicts"
    )
