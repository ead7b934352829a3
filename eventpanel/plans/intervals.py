"""Bootstrap intervals for mean abnormal returns around conflict onsets.

One onset moves many companies at once, so their returns are no independent
observations.  Whole onset days are drawn instead, each with all its returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpanel.operators import broadcast_if_small
from eventpanel.plans.returns import MAX_BROADCAST_DAYS, group_classes

CAR_COLUMNS = ("car_m1_p1", "car_0_p5", "car_m10_p10")
# Draws made by one row's task, and in all; with so many, the percentiles err by about a quarter of a percent.
BLOCK_DRAWS, DRAWS = 250, 5000


def returns_by_onset_day(cars: DataFrame, episodes: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Sum and number of cumulative returns per conflict type, window and onset day.

    With ``groups``, ``cars`` has the returns of whole groups, which count for
    each of their episodes.  Returns are summed as decimals, so the sums don't
    depend on the order of rows.
    """
    keys = ["conflict_episode_id", "zero_episode"]
    onsets = episodes.groupBy(*keys).agg(F.min("start_date3").alias("day"), F.max("type_start_international").alias("kind"))
    if groups is None:
        counted = cars.join(onsets.withColumn("episodes", F.lit(1)), keys)
    else:
        counted = cars.join(broadcast_if_small(group_classes(groups, onsets, keys), MAX_BROADCAST_DAYS), "conflict_episode_id")
    kinds = F.array_compact(F.array(F.lit("all"), F.when(F.col("kind") == 1, "international").when(F.col("kind") == 0, "internal")))
    windows = F.array(*[F.struct(F.lit(c).alias("car_window"), F.col(c).cast("decimal(30, 15)").alias("car")) for c in CAR_COLUMNS])
    rows = counted.select("day", "episodes", kinds.alias("kinds"), F.explode(windows).alias("w"))
    rows = rows.where("w.car is not null").select("day", "episodes", "w.*", F.explode("kinds").alias("conflict_type"))
    alike = rows.groupBy("conflict_type", "car_window", "day", "episodes").agg(F.sum("car").alias("total"), F.count("*").alias("cars"))
    total = F.sum(F.col("total").cast("decimal(28, 15)") * F.col("episodes").cast("decimal(9, 0)"))
    return alike.groupBy("conflict_type", "car_window", "day").agg(total.alias("total"), F.sum(F.col("cars") * F.col("episodes")).alias("cars"))


def onset_return_intervals(
    cars: DataFrame, episodes: DataFrame, groups: DataFrame | None = None, draws: int = DRAWS, seed: int = 17
) -> DataFrame:
    """Mean cumulative abnormal return per conflict type and window, with its 95% interval.

    Each group has at most one row for each calendar day, so its days go to
    every task that draws from them.  The group's own figures go with them,
    so that ``cars`` are worked out only once.  Draws are seeded by their
    number: reruns on the same rows agree.
    """
    figures = ["conflict_type", "car_window", "cars", "onset_days", "mean_car"]
    day = F.struct("day", F.col("total").cast("double").alias("total"), "cars")
    groups = (
        returns_by_onset_day(cars, episodes, groups)
        .groupBy("conflict_type", "car_window")
        .agg(
            F.sum("cars").alias("cars"),
            F.count("*").alias("onset_days"),
            (F.sum("total").cast("double") / F.sum("cars")).alias("mean_car"),
            F.array_sort(F.collect_list(day)).alias("days"),
        )
    )

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                totals, counts = np.array(row.totals), np.array(row.counts)
                rng = np.random.default_rng([seed, row.block])
                means = np.empty(min(BLOCK_DRAWS, draws - row.block * BLOCK_DRAWS))
                for k in range(len(means)):
                    drawn = rng.integers(0, len(totals), len(totals))
                    means[k] = totals[drawn].sum() / counts[drawn].sum()
                yield pd.DataFrame({c: getattr(row, c) for c in figures} | {"mean": means})

    blocks = -(-draws // BLOCK_DRAWS)
    asked = groups.select(
        *figures,
        F.col("days.total").alias("totals"),
        F.col("days.cars").alias("counts"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    schema = "conflict_type string, car_window string, cars long, onset_days long, mean_car double, mean double"
    means = asked.repartition("conflict_type", "car_window", "block").mapInPandas(draw, schema)
    limits = means.groupBy(*figures).agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
    return limits.select(*figures, F.col("limits")[0].alias("low"), F.col("limits")[1].alias("high"))
