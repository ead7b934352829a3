"""What moves arms makers' shares: a least-squares fit for each market index, and one for all markets at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERMS = ["intercept", "index_return", "onset_international", "onset_internal", "news"]
FIT_SCHEMA = (
    "index_name string, country string, term string, coefficient double, std_error double, t_stat double, observations long"
)
# Least eigenvalue of the scaled cross products below which terms count as linearly dependent.
DEPENDENT = 1e-10


POOLED_TERMS = ["market_return", "onset_international", "onset_internal", "news"]
POOLED_SCHEMA = (
    "term string, coefficient double, std_error double, t_stat double, observations long, companies long, days long"
)


def onset_days(events: DataFrame, *keys: str) -> DataFrame:
    """Whether an international or an internal onset lands, per day of ``events`` and ``keys``."""
    landed = lambda kind: F.coalesce(F.max((F.col("type_start_international") == kind).cast("double")), F.lit(0.0))
    return events.groupBy(*keys, "trading_date").agg(landed(1).alias("onset_international"), landed(0).alias("onset_internal"))


def daily_news(coverage: DataFrame) -> DataFrame:
    """The logarithm of 1 and each day's articles, repeated coverage rows counted once."""
    return coverage.distinct().groupBy(F.col("date").alias("trading_date")).agg(F.log1p(F.sum("media_coverage")).alias("news"))


def return_observations(events: DataFrame, company_returns: DataFrame, index_returns: DataFrame, coverage: DataFrame) -> DataFrame:
    """One row per index, company and day with both returns, the onsets of that day and its news."""
    days = onset_days(events.where("index_name is not null and country is not null"), "index_name", "country", "company_ticker")
    news = daily_news(coverage)
    return (
        days.join(company_returns.select("company_ticker", "trading_date", "company_return"), ["company_ticker", "trading_date"])
        .join(index_returns.select("index_name", "country", "trading_date", "index_return"), ["index_name", "country", "trading_date"])
        .where(F.col("company_return").isNotNull() & F.col("index_return").isNotNull())
        .join(news, "trading_date", "left")
        .withColumns({"intercept": F.lit(1.0), "news": F.coalesce("news", F.lit(0.0))})
    )


def return_drivers_regression(observations: DataFrame) -> DataFrame:
    """Coefficient, standard error and t statistic of each term per index and market.

    Spark sums the cross products of the terms, combined before the shuffle;
    only one small row per fit is left to solve.  Terms that are always 0 are
    left out.  Fits with dependent terms or too few observations give no rows.
    """
    columns = [*TERMS, "company_return"]
    products = F.array(*[F.sum(F.col(a) * F.col(b)) for a in columns for b in columns])
    sums = observations.groupBy("index_name", "country").agg(F.count("*").alias("observations"), products.alias("products"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fit in batch.itertuples(index=False):
                moments = np.array(fit.products, dtype=float).reshape(len(columns), -1)
                used = np.flatnonzero(moments.diagonal()[:-1] > 0)
                freedom = fit.observations - len(used)
                scale = np.sqrt(moments.diagonal()[used])
                cross = moments[np.ix_(used, used)] / np.outer(scale, scale)
                if freedom <= 0 or np.linalg.eigvalsh(cross)[0] < DEPENDENT:
                    continue
                inverse = np.linalg.inv(cross)
                scaled = inverse @ (moments[used, -1] / scale)
                left_over = max(moments[-1, -1] - scaled @ (moments[used, -1] / scale), 0.0)
                error = np.sqrt(left_over / freedom * inverse.diagonal()) / scale
                coefficient = scaled / scale
                t_stat = np.divide(coefficient, error, out=np.full(len(used), np.nan), where=error > 0)
                yield pd.DataFrame(
                    {
                        "index_name": fit.index_name,
                        "country": fit.country,
                        "term": [TERMS[k] for k in used],
                        "coefficient": coefficient,
                        "std_error": error,
                        "t_stat": t_stat,
                        "observations": fit.observations,
                    }
                )

    return sums.mapInPandas(solve, FIT_SCHEMA)


def pooled_observations(events: DataFrame, company_returns: DataFrame, index_returns: DataFrame, coverage: DataFrame) -> DataFrame:
    """One row per company, market and day with its return, the mean return of the market's indices, onsets and news."""
    market = index_returns.groupBy("country", "trading_date").agg(F.avg("index_return").alias("market_return"))
    return (
        onset_days(events.where("country is not null"), "country", "company_ticker")
        .join(company_returns.select("company_ticker", "trading_date", "company_return"), ["company_ticker", "trading_date"])
        .join(market, ["country", "trading_date"])
        .where("company_return is not null and market_return is not null")
        .join(daily_news(coverage), "trading_date", "left")
        .withColumn("news", F.coalesce("news", F.lit(0.0)))
    )


def independent_terms(cross: np.ndarray) -> list[int]:
    """The terms that don't depend linearly on earlier ones, from their cross products."""
    used: list[int] = []
    for k in range(len(cross)):
        own = cross[np.ix_(used, used)]
        left_over = cross[k, k] - (cross[k, used] @ np.linalg.solve(own, cross[used, k]) if used else 0.0)
        if left_over > DEPENDENT * max(cross[k, k], 0.0) and cross[k, k] > 0:
            used.append(k)
    return used


def pooled_return_regression(observations: DataFrame) -> DataFrame:
    """One fit over all companies, each with its own intercept, with errors clustered by company and by day.

    ``observations`` is read three times, so pass a written table.  The
    intercepts are taken out by subtracting each company's means.  Spark sums
    the terms' cross products, and then the products with the residuals for
    each cluster; only matrices of the size of the terms are solved here.  A
    term that depends on the intercepts and earlier terms gives no row.  An
    error is null where the clusters' variances cancel out, and with fewer
    than two companies or days.
    """
    columns = [*POOLED_TERMS, "company_return"]
    means = observations.groupBy("company_ticker").agg(*[F.avg(c).alias(f"mean_{c}") for c in columns])
    centred = observations.join(means, "company_ticker").select(
        "company_ticker", "trading_date", *[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in columns], *[F.col(c).alias(f"plain_{c}") for c in columns]
    )

    def products(rows: DataFrame, names: list[str]) -> np.ndarray:
        sums = rows.agg(F.array(*[F.sum(F.col(a) * F.col(b)) for a in names for b in names])).first()[0]
        return np.array([x or 0.0 for x in sums]).reshape(len(names), -1)

    spark = observations.sparkSession
    size = observations.agg(F.count("*"), F.count_distinct("company_ticker"), F.count_distinct("trading_date")).first()
    moments = products(centred, columns)
    # What rounding leaves of a term that never varies within a company counts as nothing.
    scale = np.array(centred.agg(F.array(*[F.sum(F.col(f"plain_{c}") ** 2) for c in POOLED_TERMS])).first()[0] or [], dtype=float)
    cross = moments[:-1, :-1].copy()
    for k in range(len(POOLED_TERMS)):
        if size[0] == 0 or not cross[k, k] > DEPENDENT * scale[k]:
            cross[k, :] = cross[:, k] = 0.0
    used = independent_terms(cross)
    if not used:
        return spark.createDataFrame([], POOLED_SCHEMA)
    terms = [POOLED_TERMS[k] for k in used]
    inverse = np.linalg.inv(cross[np.ix_(used, used)])
    coefficients = inverse @ moments[used, -1]
    residual = F.col("company_return") - sum((float(b) * F.col(t) for t, b in zip(terms, coefficients)), F.lit(0.0))
    scores = centred.select("company_ticker", "trading_date", *[(F.col(t) * residual).alias(t) for t in terms])

    def clustered(*keys: str) -> np.ndarray:
        return inverse @ products(scores.groupBy(*keys).agg(*[F.sum(t).alias(t) for t in terms]), terms) @ inverse

    variance = clustered("company_ticker") + clustered("trading_date") - clustered("company_ticker", "trading_date")
    rows = []
    for term, coefficient, square in zip(terms, coefficients.tolist(), variance.diagonal().tolist()):
        error = square**0.5 if square > 0 and min(size[1:]) >= 2 else None
        rows.append((term, coefficient, error, coefficient / error if error else None, *size))
    return spark.createDataFrame(rows, POOLED_SCHEMA)
