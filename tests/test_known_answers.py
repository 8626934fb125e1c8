"""Worked examples and boundary cases, on small rows built by each test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetscope.operators import changes as ch


def _growth(spark, rows):
    return spark.createDataFrame(rows, "server string, sample_date date, schema_name string, table_name string, "
                                       "table_size decimal(11,2)")


def test_replace_ci_ascii_case_only(spark):
    df = spark.createDataFrame([(1, "Foo fOO"), (2, None), (3, "no match"), (4, "a$b\\c FOO")], "id long, note string")
    _, changed = ch.replace_ci(df, "note", "foo", "x", "id")
    assert {r.id: r.note_after for r in changed.collect()} == {1: "x x", 4: "a$b\\c x"}
    _, none = ch.replace_ci(df, "note", "", "x", "id")
    assert none.count() == 0


def _bounds(spark, rows):
    return spark.createDataFrame(rows, "server string, schema_name string, table_name string, name string, "
                                       "position int, method string, expression string, description string")


def _day_number(day: dt.date) -> str:
    return str(day.toordinal() - dt.date(1970, 1, 1).toordinal() + 719528)


def test_update_undo_round_trip(spark, odd):
    payments = spark.read.parquet(f"{odd}/payments.parquet")
    first, u1 = ch.update_with_undo(payments, ["payment_id"], {"status": F.lit("x"), "note": F.lit(None).cast("string")},
                                    F.col("currency") == "eur")
    second, u2 = ch.update_with_undo(first, ["payment_id"], {"status": F.lit("y")}, F.col("attempts") > 3)
    restored = ch.apply_undo(second, [ch.Undo("update", u1, ("status", "note")), ch.Undo("update", u2, ("status",))],
                             "payment_id")
    assert restored.exceptAll(payments).count() == 0 and payments.exceptAll(restored).count() == 0


def test_update_refuses_key_and_unknown_columns(spark):
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    for bad in ({"id": F.lit(2)}, {"nope": F.lit(1)}):
        try:
            ch.update_with_undo(df, ["id"], bad, F.lit(True))
        except ch.ChangeRefused:
            continue
        raise AssertionError("change was not refused")


def test_sql_dump_escapes(spark):
    # Made-up row with characters that need escaping.
    df = spark.createDataFrame([(1, "it's\ta\\b\nNULL", None, Decimal("5.00"))], "id long, s string, n string, a decimal(12,2)")
    stmt = ch.sql_dump_statements(df, "t", key="id").collect()[0].stmt
    assert stmt == "INSERT INTO t (id, s, n, a) VALUES (1, 'it\\'s\\ta\\\\b\\nNULL', NULL, 5.00);"
