"""Change batches: dry runs, commits, roll-back and undo, on made-up payments."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.operators import changes as ch

SCHEMA = "payment_id long, server string, status string, amount int"
ROWS = [(1, "s", "new", 10), (2, "s", "new", 20), (3, "s", "held", 30), (4, "s", None, None)]


def _changes(spark):
    return [ch.Change("update", F.col("status") == "new", {"status": F.lit("held")}),
            ch.Change("delete", (F.col("status") == "held") & (F.col("amount") > 15)),
            ch.Change("replace", rows=spark.createDataFrame([(1, "s", "paid", 11), (9, "s", "paid", 99)], SCHEMA))]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_dry_run_counts_like_a_real_run_and_changes_nothing(spark):
    payments = spark.createDataFrame(ROWS, SCHEMA)
    table, audit, _ = ch.change_batch(payments, _changes(spark), "payment_id")
    same, dry, _ = ch.change_batch(payments, _changes(spark), "payment_id", dry_run=True)
    # The delete sees what the update before it did.
    assert [r.rows for r in audit.orderBy("seq").collect()] == [r.rows for r in dry.orderBy("seq").collect()] == [2, 2, 2]
    assert _rows(same) == _rows(payments)
    assert _rows(table) == sorted([(1, "s", "paid", 11), (4, "s", None, None), (9, "s", "paid", 99)], key=str)


def test_a_batch_is_undone_with_its_logs(spark):
    payments = spark.createDataFrame(ROWS, SCHEMA)
    table, _, undos = ch.change_batch(payments, _changes(spark), "payment_id")
    assert _rows(ch.apply_undo(table, undos, "payment_id")) == _rows(payments)


def test_a_failure_goes_back_to_the_last_commit(spark):
    payments = spark.createDataFrame(ROWS, SCHEMA)
    for bad in (ch.Change("update", F.lit(True), {"payment_id": F.lit(1)}), ch.Change("delete", F.col("no_such_column") > 1)):
        steps = [*_changes(spark)[:2], ch.Change("delete", F.col("payment_id") == 1), bad, _changes(spark)[2]]
        table, audit, undos = ch.change_batch(payments, steps, "payment_id", commit_every=2)
        assert [r.status.split(":")[0] for r in audit.orderBy("seq").collect()] == [
            "committed", "committed", "rolled_back", "error", "skipped"]
        assert _rows(table) == sorted([(1, "s", "held", 10), (4, "s", None, None)], key=str) and len(undos) == 2
