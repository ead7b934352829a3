"""The fit for each market index against a plain least-squares fit of the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from eventpanel import jobs
from eventpanel.plans.regression import TERMS, return_drivers_regression
from eventpanel.plans.sql import composed_sql
from tests.conftest import data_dir, duck_for

OBSERVATIONS_SQL = """
SELECT DISTINCT p.index_name, p.country, p.company_ticker, p.trading_date, c.company_return, 1.0 AS intercept, i.index_return,
       EXISTS (FROM build_event_panel e WHERE e.company_ticker = p.company_ticker AND e.trading_date = p.trading_date
               AND e.country = p.country AND e.type_start_international = 1)::DOUBLE AS onset_international,
       EXISTS (FROM build_event_panel e WHERE e.company_ticker = p.company_ticker AND e.trading_date = p.trading_date
               AND e.country = p.country AND e.type_start_international = 0)::DOUBLE AS onset_internal,
       ln(1 + coalesce(n.articles, 0)) AS news
FROM build_event_panel p
JOIN company_daily_returns c ON c.company_ticker = p.company_ticker AND c.trading_date = p.trading_date
JOIN index_daily_returns i ON i.index_name = p.index_name AND i.country = p.country AND i.trading_date = p.trading_date
LEFT JOIN (SELECT date, sum(media_coverage) AS articles FROM (SELECT DISTINCT * FROM news_coverage) GROUP BY date) n
  ON n.date = p.trading_date
WHERE c.company_return IS NOT NULL AND i.index_return IS NOT NULL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fits_match_least_squares(spark, folder):
    path = data_dir(folder)
    found = {(r.index_name, r.country, r.term): r for r in jobs.return_drivers_regression(spark, path).collect()}
    con = duck_for(path)
    for name in ("build_event_panel", "company_daily_returns", "index_daily_returns"):
        con.execute(f"CREATE TABLE {name} AS {composed_sql(name)}")
    expected = 0
    for (index_name, country), rows in con.sql(OBSERVATIONS_SQL).df().groupby(["index_name", "country"]):
        used = [t for t in TERMS if (rows[t] != 0).any()]
        x, y = rows[used].to_numpy(float), rows["company_return"].to_numpy(float)
        if len(x) <= len(used) or np.linalg.matrix_rank(x) < len(used):
            continue
        coefficients = np.linalg.lstsq(x, y, rcond=None)[0]
        variance = ((y - x @ coefficients) ** 2).sum() / (len(x) - len(used))
        errors = np.sqrt(variance * np.linalg.inv(x.T @ x).diagonal())
        for term, coefficient, error in zip(used, coefficients, errors):
            row = found[index_name, country, term]
            assert row.observations == len(x)
            assert np.allclose([row.coefficient, row.std_error, row.t_stat], [coefficient, error, coefficient / error], rtol=1e-7)
            expected += 1
    assert expected == len(found) > 0


def test_dependent_terms_and_few_observations_give_no_rows(spark):
    columns = ["index_name", "country", *TERMS, "company_return"]
    dependent = [("A", "X", 1.0, k / 10, 1.0, 0.0, 0.0, k * k / 50) for k in range(9)]
    few = [("B", "X", 1.0, k / 10, 0.0, 0.0, 0.0, k / 50) for k in range(2)]
    enough = [("C", "X", 1.0, k / 10, 0.0, 0.0, 0.0, k * k / 50) for k in range(9)]
    rows = return_drivers_regression(spark.createDataFrame(dependent + few + enough, columns)).collect()
    assert sorted((r.index_name, r.term) for r in rows) == [("C", "index_return"), ("C", "intercept")]
