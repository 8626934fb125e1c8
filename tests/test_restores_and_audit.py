"""Restore planning, the statement audit and the rewriting of schema dumps, on small rows built by each test."""

from __future__ import annotations

import datetime as dt

import pytest
from fleetscope.operators import restores as rs
from fleetscope.operators.audit import dml_audit

CATALOG = ("uuid string, level int, ref_full_backup string, start_time timestamp_ntz, end_time timestamp_ntz, binlog_file string, "
           "binlog_first string, binlog_last string, binlog_last_ts timestamp_ntz, server string, status int, backup_tool string, "
           "bulocation string, binlog_position bigint")


def _at(day, hour):
    return dt.datetime(2024, 1, day, hour)


def _catalog(spark):
    def state(uuid, level, day, file, full=None):
        return (uuid, level, full, _at(day, 1), _at(day, 2), f"bin.{file:06}", None, None, None, "s", 0, "tool", f"/b/{uuid}", 100)

    def piece(uuid, full, first, last, day, hour):
        return (uuid, 3, full, _at(day, hour), _at(day, hour), None, f"bin.{first:06}", f"bin.{last:06}", _at(day, hour), "s", 0,
                "logs", f"/b/{uuid}", None)

    return spark.createDataFrame([
        state("full", 0, 1, 10), state("inc", 1, 2, 12, "full"), piece("p1", "full", 10, 11, 1, 23),
        piece("p2", "full", 12, 12, 2, 23), piece("p3", "full", 14, 14, 4, 1),
        state("later", 0, 3, 14), piece("q1", "later", 14, 15, 3, 20)], CATALOG)


def _requests(spark):
    return spark.createDataFrame([
        (1, "full", "2024-01-02T12:00:00"), (2, "full", "bin.000011:5"), (3, "full", "2024-01-03 12:00:00"), (4, "full", "soon"),
        (5, "gone", "2024-01-03 12:00:00"), (6, "full", "2023-12-31 00:00:00"), (7, "full", "2024-01-02 02:00:00")],
        "request_id bigint, full_uuid string, target string")


def test_spans_end_where_a_log_file_is_missing(spark):
    out = {r.uuid: (r.from_ts, r.to_ts, r.pieces, r.gap_file) for r in rs.recoverable_spans(_catalog(spark)).collect()}
    assert out == {"full": (_at(1, 2), _at(2, 23), 2, 13), "later": (_at(3, 2), _at(3, 20), 1, None)}


def test_requests_are_judged_by_time_and_position(spark):
    out = {r.request_id: (r.reason, r.covering_uuid, r.other_full) for r in rs.pit_coverage(_catalog(spark), _requests(spark)).collect()}
    assert out == {1: ("reached", "p2", None), 2: ("reached", "p1", None), 3: ("out of reach", None, "later"),
                   4: ("malformed target", None, None), 5: ("unknown full", None, None), 6: ("out of reach", None, None),
                   7: ("reached", "inc", None)}


def test_restore_steps_are_full_incrementals_then_log_pieces(spark):
    steps = {}
    for r in rs.restore_chain(_catalog(spark), _requests(spark)).orderBy("request_id", "step").collect():
        steps.setdefault(r.request_id, []).append(r.uuid)
    assert steps == {1: ["full", "inc", "p2"], 2: ["full", "p1"], 7: ["full", "inc"]}


def _dump(spark, text):
    return spark.createDataFrame([("s", "schema.sql", i, line) for i, line in enumerate(text.split("\n"), 1)],
                                 "server string, file string, line_no bigint, line string")


@pytest.mark.parametrize("statement, rules", [
    ("UPDATE t SET note = 'x where or <'", {"missing_where"}),
    ("UPDATE t SET note = 'a' WHERE id = 5", set()),
    ("update t set id = 4 where id = 5", {"key_assignment"}),
    ("DELETE FROM t WHERE id = 5 OR 1=1", {"or_in_where"}),
    ("DELETE FROM t WHERE id > 5", {"range_in_where"}),
    ("DELETE FROM t WHERE note = 'a'", {"unindexed_filter"}),
    ("DELETE FROM small WHERE note = 'a'", set()),
    ("UPDATE t SET note = 'a' WHERE id = 5 AND NOT code", {"not_in_update"}),
    ("UPDATE t SET note = 'a' WHERE id = 5 AND code IS NOT NULL", set()),
    ("INSERT INTO t SELECT * FROM small", {"insert_select"}),
    ("DROP TABLE t", {"not_dml"}),
    ("SET autocommit=1", set()),
    ("SELECT '" + "x" * 65535 + "'", {"huge_text"}),
])
def test_each_audit_rule(spark, statement, rules):
    logged = spark.createDataFrame([("s", "f", 1, None, 7, "Query", statement)], "server string, file string, line_no bigint, "
                                   "ts timestamp_ntz, thread_id bigint, command string, text string")
    dump = _dump(spark, "\n".join(f"CREATE TABLE `{t}` (\n  `id` int,\n  `note` text,\n  PRIMARY KEY (`id`)\n) ENGINE=InnoDB"
                                  for t in ("t", "small")))
    stats = spark.createDataFrame([("s", "x", "small", 9), ("s", "x", "t", None)],
                                  "server string, schema_name string, table_name string, table_rows bigint")
    assert {r.rule for r in dml_audit(logged, dump, stats).collect()} == rules
