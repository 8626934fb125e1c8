"""Jobs that change the payments table or rebuild it from backups, and the fleet's morning report.

Like the other jobs they take ``(spark, tables_dir)`` and publish new table versions below the session's output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.operators import batches, layers, merges
from fleetscope.plans import jobs
from fleetscope.plans.publish import write_version
from fleetscope.session import new_run_dir, output_dir
from fleetscope.sources.tables import read_table

# Changes after which a batch keeps what it has done so far.
COMMIT_EVERY = 100
FULL_AT, RESTORE_AT = "2024-03-01 00:00:00", "2024-03-15 12:20:00"
# Grades of the morning report, the worst first.
GRADES = ("CRITICAL", "WARNING", "UNKNOWN", "OK")


def _replay(spark: SparkSession, tables_dir: str) -> tuple[batches.Replay, str]:
    """Run the requested batches and publish the new table with its undo log; returns that version's folder too."""
    payments, requests = read_table(spark, tables_dir, "payments"), read_table(spark, tables_dir, "change_requests")
    done = batches.replay_batches(payments, requests, COMMIT_EVERY)
    root = f"{output_dir(spark)}/payments_batches"
    return done, f"{root}/versions/{write_version(done.table, done.undo, root)}"


def change_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all requested batches to payments and report what became of each change."""
    done, _ = _replay(spark, tables_dir)
    return done.audit


def undo_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL that takes back what the batches committed, also written as one script per server.

    A server's script is a folder of text files, to be run in order of their names; it is one transaction.
    """
    _, version = _replay(spark, tables_dir)
    path = new_run_dir(spark, "undo_scripts")
    batches.undo_statements(spark.read.parquet(f"{version}/undo"), read_table(spark, tables_dir, "payments")).write.parquet(f"{path}/statements")
    statements = spark.read.parquet(f"{path}/statements")
    ends = statements.groupBy("server").agg(F.max("step").alias("last"))
    frame = F.explode(F.array(F.struct(F.lit(0).alias("step"), F.lit("BEGIN;").alias("stmt")), F.struct((F.col("last") + 1).alias("step"), F.lit("COMMIT;").alias("stmt"))))
    script = statements.select("server", "step", "stmt").unionByName(ends.select("server", frame.alias("f")).select("server", "f.*"))
    (script.repartitionByRange("server", "step").sortWithinPartitions("server", "step").select("server", "stmt")
     .write.partitionBy("server").text(f"{path}/scripts"))
    return statements


def bulk_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the updates of the change requests into payments at once, refusing payments that get two values for a column."""
    payments = read_table(spark, tables_dir, "payments")
    values = read_table(spark, tables_dir, "change_requests").where("op = 'update'").drop("server")
    new, outcomes = merges.merge_values(payments, values, "payment_id")
    root = f"{output_dir(spark)}/payments_bulk_update"
    version = write_version(new, outcomes, root)
    return spark.read.parquet(f"{root}/versions/{version}/undo").select(
        "payment_id", "outcome", "changed", F.col("before.amount").alias("old_amount"), F.col("after.amount").alias("new_amount"),
        F.col("before.status").alias("old_status"), F.col("after.status").alias("new_status"))


def replace_two_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the requested new rows into payments, where ids and account codes are both unique per server."""
    payments = read_table(spark, tables_dir, "payments")
    rows = read_table(spark, tables_dir, "change_requests").where("op in ('insert', 'upsert')").withColumn("payment_id", F.coalesce("payment_id", -F.col("change_id")))
    new, history = merges.upsert_by_keys(payments, rows, ["payment_id", "account_code"], ["batch_id", "change_no", "change_id"], "change_id")
    root = f"{output_dir(spark)}/payments_two_keys"
    version = write_version(new, history, root)
    return spark.read.parquet(f"{root}/versions/{version}/undo").select("server", "payment_id", "change_id", "displaced_by")


def layered_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily and hourly deltas of payments, then restore the table from the full and these pieces alone."""
    changes, path, pieces = read_table(spark, tables_dir, "payment_changes"), new_run_dir(spark, "payment_layers"), []
    for layer in layers.LAYERS:
        deltas = layers.delta_pieces(changes, "payment_id", layer)
        deltas.repartition("taken_at").write.partitionBy("taken_at").parquet(f"{path}/{layer.name}")
        pieces.append((layer, spark.read.schema(deltas.schema).parquet(f"{path}/{layer.name}")))
    return layers.restore_layers(read_table(spark, tables_dir, "payments"), FULL_AT, pieces, "payment_id", RESTORE_AT)


def fleet_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One graded row per server and check, with the server's worst grade; written with the worst servers first."""
    saturation = jobs.connection_saturation(spark, tables_dir)
    connections = saturation.groupBy("server").agg(F.max_by("status", "day").alias("state")).withColumn("check_name", F.lit("connections"))
    any_is = lambda grade: F.bool_or(F.col("status") == grade)
    partitions = jobs.partition_coverage(spark, tables_dir).groupBy("server").agg(
        F.when(any_is("CRITICAL"), "CRITICAL").when(any_is("OK"), "OK").otherwise("UNKNOWN").alias("state")).withColumn("check_name", F.lit("partitions"))
    backups = jobs.backup_freshness(spark, tables_dir).where("kind <> 'dump'").select(
        "server", F.when(F.col("ok"), "OK").otherwise("CRITICAL").alias("state"), F.concat(F.lit("backup_"), "kind").alias("check_name"))
    sound = F.coalesce(F.col("threads_ok") & F.col("primary_ok"), F.lit(False)) & ~(F.col("status").eqNullSafe("broken"))
    replication = jobs.replica_health(spark, tables_dir).select("server", F.when(~sound, "CRITICAL").when(F.col("stale"), "UNKNOWN").when(
        F.col("status") == "behind", "WARNING").otherwise("OK").alias("state"), F.lit("replication").alias("check_name"))
    checks = connections.unionByName(partitions).unionByName(backups).unionByName(replication)
    place = F.array_position(F.array(*[F.lit(g) for g in GRADES]), F.col("state"))
    worst = F.min_by("state", place).over(Window.partitionBy("server"))
    path = new_run_dir(spark, "fleet_health")
    rank = F.array_position(F.array(*[F.lit(g) for g in GRADES]), F.col("worst"))
    checks.select("server", "check_name", "state", worst.alias("worst")).orderBy(rank, "server", "check_name").write.parquet(path)
    return spark.read.parquet(path)
