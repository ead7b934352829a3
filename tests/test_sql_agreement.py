"""Each job agrees with its independent SQL formulation run in DuckDB."""

from __future__ import annotations

import pytest

from eventpanel import jobs
from eventpanel.plans.sql import composed_sql, sql_names
from tests.conftest import assert_same_rows, data_dir, duck_for

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", [n for n in sql_names() if hasattr(jobs, n)])
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    result = getattr(jobs, name)(spark, path)
    con = duck_for(path)
    rel = con.sql(composed_sql(name))
    assert rel.columns == result.columns
    assert_same_rows(result, rel.fetchall())
