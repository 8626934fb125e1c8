"""The nightly partition run on hand-worked partitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.plans.lifecycle import Policy, partition_lifecycle
from fleetscope.plans.publish import Journal, read_current

BOUNDS = "server string, schema_name string, table_name string, name string, position int, method string, expression string, description string"
EPOCH = dt.date(1970, 1, 1)


def _bounds(server, *months, last=True):
    rows = [(server, "shop", "payments", f"p{n}", n, "RANGE", "to_days(`created_at`)", str((dt.date(2023, m, 1) - EPOCH).days + 719528)) for n, m in enumerate(months, 1)]
    return rows + [(server, "shop", "payments", "pmax", len(rows) + 1, "RANGE", "to_days(`created_at`)", "MAXVALUE")] * last


def test_archived_partitions_go_and_new_ones_come(spark, tmp_path):
    # One row per month from January; s2 has a row beyond its last bound, and s3 has no rows.
    rows = [(100 * s + m, f"s{s}", dt.datetime(2023, m, 5), "done" if m != 2 else "open") for s in (1, 2) for m in (range(1, 7) if s == 1 else range(1, 8))]
    table = spark.createDataFrame(rows, "payment_id bigint, server string, created_at timestamp_ntz, status string")
    bounds = spark.createDataFrame(_bounds("s1", 2, 3, 4, 5, 6, 7) + _bounds("s2", 2, 3, 4, 5, 6, 7) + _bounds("s3", 2, 3, last=False), BOUNDS)
    policy = Policy("2023-06-15", 2, "months", F.col("status") == "done", "2023-08-20", most_dropped=2)
    journal = Journal(spark, str(tmp_path / "run"))
    left = partition_lifecycle(table, bounds, table.where("payment_id = 101"), policy, journal)
    found = {s: [(r.name, r.position, r.bound_ts and r.bound_ts.month, r.state, r.rows) for r in sorted(left.where(F.col("server") == s).collect(), key=lambda r: r.position)]
             for s in ("s1", "s2", "s3")}
    assert found["s1"] == [("p3", 1, 4, "kept", 1), ("p4", 2, 5, "kept", 1), ("p5", 3, 6, "kept", 1), ("p6", 4, 7, "kept", 1),
                           ("p7", 5, 8, "added", 0), ("p8", 6, 9, "added", 0), ("pmax", 7, None, "kept", 0)]
    assert found["s2"] == [("p3", 1, 4, "kept", 1), ("p4", 2, 5, "kept", 1), ("p5", 3, 6, "kept", 1), ("p6", 4, 7, "kept", 1), ("pmax", 5, None, "kept", 1)]
    assert found["s3"][:3] == [("p1", 1, 2, "kept", 0), ("p2", 2, 3, "kept", 0), ("p3", 3, 4, "added", 0)]
    assert sorted(r.payment_id for r in read_current(spark, str(tmp_path / "run/archive")).collect()) == [101, 103, 201, 203]
    report = {r.server: (r.safe, r.archived_rows, r.dropped, r.added, r.refused) for r in read_current(spark, str(tmp_path / "run/report")).collect()}
    assert report == {"s1": (True, 1, 2, 2, 0), "s2": (True, 2, 2, 0, 1), "s3": (False, 0, 0, 6, 0)}
    # A second run finds all steps finished, whatever it is given.
    again = partition_lifecycle(table.limit(0), bounds.limit(0), table, policy, journal)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, left.collect()), key=str)


def test_a_rerun_goes_on_after_a_failed_step(spark, tmp_path):
    journal, made = Journal(spark, str(tmp_path)), []

    def make(name, fail=False):
        made.append(name)
        return spark.range(3).select(F.raise_error(F.lit("stopped")) if fail else "id")

    journal.step("one", lambda: make("one"))
    with pytest.raises(Exception, match="stopped"):
        journal.step("two", lambda: make("two", fail=True)).count()
    assert journal.step("one", lambda: make("one")).count() == journal.step("two", lambda: make("two")).count() == 3
    assert made == ["one", "two", "two"]
