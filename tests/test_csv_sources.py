"""Raw tables delivered as CSV text: exact round trips and header-name typing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from eventpanel import jobs
from eventpanel.sources.schemas import RAW_SCHEMAS
from eventpanel.sources.tables import  read_csv_table, read_table

from .conftest import data_dir, row_bag


def _bag(df):
    return row_bag(tuple(r) for r in df.collect())


def _write_text(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, f"{name}.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_header_names_pick_columns_and_tokens_become_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-feed-")
    # A made-up index feed: columns out of order, an extra column, a null token.
    path = _write_text(
        folder,
        "index_quotes",
        "index_name,note,PX_LAST,Dates,country\n"
        "Index A,x,101.5,4.1.2010,UK\n"
        "Index A,y,#N/A,5.1.2010,UK\n"
        '"Index, B",,7,#NAME?,\n',
    )
    df = read_csv_table(spark, path, "index_quotes", null_tokens=["#N/A"])
    assert df.schema == RAW_SCHEMAS["index_quotes"]
    rows = sorted(((r.index_name, r.PX_LAST, r.Dates, r.country) for r in df.collect()), key=lambda r: (r[0], r[2]))
    assert rows == [
        ("Index A", 101.5, "4.1.2010", "UK"),
        ("Index A", None, "5.1.2010", "UK"),
        ("Index, B", 7.0, "#NAME?", None),
    ]


def test_missing_header_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-feed-")
    path = _write_text(folder, "index_quotes", "index_name,Dates\nIndex A,4.1.2010\n")
    with pytest.raises(ValueError, match="PX_LAST"):
        read_csv_table(spark, path, "index_quotes")


def test_typed_columns_parse_from_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-feed-")
    names = [f.name for f in RAW_SCHEMAS["conflict_years"]]
    values = {
        "conflict_id": "7",
        "location": "Testland",
        "side_a": "Government of Testland",
        "year": "2010",
        "start_date": "2009-12-30",
        "start_prec": "1",
        "start_date2": "2010-01-04",
        "version": "1.0",
    }
    path = _write_text(
        folder, "conflict_years", ",".join(names) + "\n" + ",".join(values.get(n, "") for n in names) + "\n"
    )
    row = read_csv_table(spark, path, "conflict_years").collect()[0]
    assert row.conflict_id == 7 and row.year == 2010 and row.start_prec == 1
    assert row.start_date == dt.date(2009, 12, 30) and row.start_date2 == dt.date(2010, 1, 4)
    assert row.side_b is None and row.intensity_level is None


def test_only_used_columns_are_checked(spark, tmp_path):
    years = read_table(spark, data_dir("odd"), "conflict_years")
    years.drop("gwno_loc").write.parquet(str(tmp_path / "unused" / "conflict_years.parquet"))
    years.drop("region").write.parquet(str(tmp_path / "used" / "conflict_years.parquet"))
    assert jobs.ingest_conflict_years(spark, str(tmp_path / "unused")).count() > 0
    with pytest.raises(ValueError, match="missing column region"):
        jobs.ingest_conflict_years(spark, str(tmp_path / "used"))
