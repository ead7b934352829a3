"""Pooled fits and bootstrap intervals against plain numpy versions of the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from eventpanel import jobs
from eventpanel.plans.intervals import onset_return_intervals
from eventpanel.plans.regression import POOLED_TERMS, pooled_return_regression
from eventpanel.plans.sql import composed_sql
from tests.conftest import data_dir, duck_for

OBSERVATIONS_SQL = """
SELECT p.company_ticker, p.trading_date, c.company_return, i.market_return,
       coalesce(max((p.type_start_international = 1)::DOUBLE), 0) AS onset_international,
       coalesce(max((p.type_start_international = 0)::DOUBLE), 0) AS onset_internal,
       ln(1 + coalesce(any_value(n.articles), 0)) AS news
FROM build_event_panel p
JOIN company_daily_returns c ON c.company_ticker = p.company_ticker AND c.trading_date = p.trading_date
JOIN (SELECT country, trading_date, avg(index_return) AS market_return FROM index_daily_returns GROUP BY ALL) i
  ON i.country = p.country AND i.trading_date = p.trading_date
LEFT JOIN (SELECT date, sum(media_coverage) AS articles FROM (SELECT DISTINCT * FROM news_coverage) GROUP BY date) n
  ON n.date = p.trading_date
WHERE c.company_return IS NOT NULL AND i.market_return IS NOT NULL
GROUP BY p.company_ticker, p.country, p.trading_date, c.company_return, i.market_return
"""


def plain_fit(rows: pd.DataFrame) -> dict[str, tuple[float, float]]:
    """Least squares with a column for each company, and clustered errors."""
    companies = pd.get_dummies(rows["company_ticker"]).to_numpy(float)
    used, x = [], companies
    for term in POOLED_TERMS:
        more = np.column_stack([x, rows[term]])
        if np.linalg.matrix_rank(more) > x.shape[1]:
            used, x = [*used, term], more
    y = rows["company_return"].to_numpy(float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    scores, inverse = pd.DataFrame(x * (y - x @ beta)[:, None]), np.linalg.pinv(x.T @ x)
    total = 0
    for sign, keys in ((1, ["company_ticker"]), (1, ["trading_date"]), (-1, ["company_ticker", "trading_date"])):
        sums = scores.groupby([rows[k].to_numpy() for k in keys]).sum().to_numpy()
        total = total + sign * inverse @ sums.T @ sums @ inverse
    first = companies.shape[1]
    return {t: (beta[first + k], total[first + k, first + k]) for k, t in enumerate(used)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pooled_fit_equals_least_squares_with_company_columns(spark, folder):
    path = data_dir(folder)
    found = {r.term: r for r in jobs.pooled_return_regression(spark, path).collect()}
    con = duck_for(path)
    for name in ("build_event_panel", "company_daily_returns", "index_daily_returns"):
        con.execute(f"CREATE TABLE {name} AS {composed_sql(name)}")
    rows = con.sql(OBSERVATIONS_SQL).df()
    expected = plain_fit(rows)
    assert found.keys() == expected.keys() and found
    for term, (coefficient, variance) in expected.items():
        row = found[term]
        assert (row.observations, row.companies, row.days) == (len(rows), rows.company_ticker.nunique(), rows.trading_date.nunique())
        assert np.isclose(row.coefficient, coefficient, rtol=1e-7)
        assert np.isclose(row.std_error, variance**0.5, rtol=1e-6) if variance > 1e-20 else row.std_error is None


def test_pooled_fit_leaves_out_dependent_terms(spark):
    columns = ["company_ticker", "trading_date", "company_return", *POOLED_TERMS]
    rows = [(t, d, (d * 7 % 5) / 10, (d * 3 % 7) / 10, float(t == "A"), (d * 3 % 7) / 5, 0.0) for t in "AB" for d in range(9)]
    fitted = pooled_return_regression(spark.createDataFrame(rows, columns)).collect()
    assert [r.term for r in fitted] == ["market_return"]
    assert pooled_return_regression(spark.createDataFrame(rows, columns).limit(0)).count() == 0
    alone = pooled_return_regression(spark.createDataFrame(rows[:9], columns)).collect()
    assert alone[0].std_error is None and alone[0].t_stat is None


def test_intervals_resample_whole_onset_days(spark):
    rng = np.random.default_rng(2)
    cars, episodes = [], []
    for k in range(30):
        episodes.append((f"{k}_x", 0, f"2001-01-{k % 15 + 1:02d}", [1, 0, None][k % 3]))
        cars += [(f"{k}_x", 0, float(rng.normal(k % 15, 1)), None, 0.5) for _ in range(k % 4 + 1)]
    cars_df = spark.createDataFrame(cars, "conflict_episode_id string, zero_episode int, car_m1_p1 double, car_0_p5 double, car_m10_p10 double")
    episodes_df = spark.createDataFrame(episodes, "conflict_episode_id string, zero_episode int, start_date3 string, type_start_international int")
    found = {(r.conflict_type, r.car_window): r for r in onset_return_intervals(cars_df, episodes_df).collect()}
    assert len(found) == 6
    assert (found["all", "car_m10_p10"].low, found["all", "car_m10_p10"].high) == (0.5, 0.5)
    day = {e[0]: e[2] for e in episodes}
    sums = pd.DataFrame({"day": [day[c[0]] for c in cars], "car": [c[2] for c in cars]}).groupby("day").car.agg(["sum", "count"]).to_numpy()
    drawn = rng.integers(0, len(sums), (100_000, len(sums)))
    means = sums[drawn, 0].sum(axis=1) / sums[drawn, 1].sum(axis=1)
    row, limits = found["all", "car_m1_p1"], np.percentile(means, [1.5, 3.5, 96.5, 98.5])
    assert (row.cars, row.onset_days) == (len(cars), 15) and np.isclose(row.mean_car, np.mean([c[2] for c in cars]))
    assert limits[0] < row.low < limits[1] and limits[2] < row.high < limits[3]
    again = onset_return_intervals(cars_df.orderBy("car_m1_p1"), episodes_df).collect()
    assert {(r.conflict_type, r.car_window): r for r in again} == found
