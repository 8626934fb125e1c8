"""Each report with SQL beside it equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from fleetscope.plans import jobs
from fleetscope.plans.sql import report_sql

REPORTS = sorted(report_sql())


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, folder):
    tables = Path(data_root) / folder
    con = duckdb.connect()
    for f in tables.glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    expected = con.execute(report_sql()[name]).fetchall()
    got = getattr(jobs, name)(spark, str(tables)).collect()
    assert _rows(got) == _rows(expected)
