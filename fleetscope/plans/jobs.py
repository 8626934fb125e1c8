"""End-to-end jobs over a folder of fleet tables, one function per report or table.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet``, runs the operators with the parameters below, and returns
the result as a DataFrame. Jobs whose output is a table (event tables, size history,
archives, new table versions) also publish it below the session's output folder
(``spark.fleetscope.output.dir``, else the warehouse).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import audit
from fleetscope.operators import backups as bk
from fleetscope.operators import changes as ch
from fleetscope.operators import grants as gr
from fleetscope.operators import growth as gw
from fleetscope.operators import imports as im
from fleetscope.operators import partitions as pt
from fleetscope.operators import restores as rs
from fleetscope.operators import series as se
from fleetscope.operators import transactions as tx
from fleetscope.plans.publish import publish_input, publish_partitions, write_version
from fleetscope.session import new_run_dir, output_dir
from fleetscope.sources import binlog, dumps, general_log, innodb_status, replica_status
from fleetscope.sources.tables import read_table

# Report date and parameters of the fleet reports.
AS_OF = "2024-03-31"
AS_OF_TS = "2024-03-31 00:00:00"
TOP_N = 20
LARGEST_N = 10
STALE_S = 600
PIT_TARGET = "2024-03-15 12:00:00"
PARTITION_UNTIL = "2024-06-30 00:00:00"
DROP_CUTOFF = "2024-03-01 00:00:00"
ARCHIVE_FILTER_STATUS = "captured"
TRACKED_TABLES = ("shop.payments", "billing.invoices", "shop.cart_items")
# Archive folders that one task writes.
FOLDERS_PER_TASK = 100
# Host move applied by the grant diff: accounts on 10.% move to 10.0.%.
HOST_MAP = {"10.%": "10.0.%"}


# ----------------------------------------------------------------------------- tables from text

def binlog_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event table of the decoded binary logs."""
    return binlog.binlog_events(read_table(spark, tables_dir, "binlog_lines")).select(*binlog.EVENT_COLUMNS)


def binlog_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the binlog event table and publish it partitioned by server and event date.

    Rerunning over the same files rewrites the same partitions with the same rows.
    """
    events = binlog_events(spark, tables_dir)
    path = f"{output_dir(spark)}/binlog_events"
    written = publish_input(events.withColumn("event_date", F.to_date("ts")), path, tables_dir, ["server", "event_date"])
    return written.select(*binlog.EVENT_COLUMNS)


def statements(spark: SparkSession, tables_dir: str, commands=general_log.DEFAULT_COMMANDS) -> DataFrame:
    """General-log statements (default commands)."""
    return general_log.general_log_statements(read_table(spark, tables_dir, "querylog_lines"), commands)


def general_log_statement_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the statement table and publish it partitioned by server and day."""
    stm = statements(spark, tables_dir)
    path = f"{output_dir(spark)}/general_log_statements"
    written = publish_input(stm.withColumn("day", F.to_date("ts")), path, tables_dir, ["server", "day"])
    return written.select(*general_log.STATEMENT_COLUMNS)


def _status_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "status_lines")


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction records of the engine status samples."""
    return innodb_status.innodb_transactions(_status_lines(spark, tables_dir))


def counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter rows of the engine status samples."""
    return innodb_status.innodb_counters(_status_lines(spark, tables_dir))


def innodb_transaction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the transaction table and publish it partitioned by server and day."""
    path = f"{output_dir(spark)}/innodb_transactions"
    written = publish_input(transactions(spark, tables_dir).withColumn("day", F.to_date("sample_ts")), path,
                            tables_dir, ["server", "day"])
    return written.select(*innodb_status.TRANSACTION_COLUMNS)


def innodb_counter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the counter table and publish it partitioned by server and day."""
    path = f"{output_dir(spark)}/innodb_counters"
    written = publish_input(counters(spark, tables_dir).withColumn("day", F.to_date("sample_ts")), path,
                            tables_dir, ["server", "day"])
    return written.select(*innodb_status.COUNTER_COLUMNS)


def replica_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica status polls."""
    return replica_status.replica_polls(_status_lines(spark, tables_dir))


def primary_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary status polls."""
    return replica_status.primary_polls(_status_lines(spark, tables_dir))


def replica_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the replica poll table."""
    path = f"{output_dir(spark)}/replica_polls"
    written = publish_input(replica_polls(spark, tables_dir), path, tables_dir, ["server"])
    return written.select(*replica_status.REPLICA_COLUMNS)


def primary_status_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the primary poll table."""
    path = f"{output_dir(spark)}/primary_polls"
    written = publish_input(primary_polls(spark, tables_dir), path, tables_dir, ["server"])
    return written.select(*replica_status.PRIMARY_COLUMNS)


def grant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Privilege rows of the grant dumps."""
    return dumps.grant_rows(read_table(spark, tables_dir, "dump_lines"))


# ----------------------------------------------------------------------------- growth

def size_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily size samples of every listing."""
    return gw.table_size_samples(read_table(spark, tables_dir, "file_listings"))


def compared_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size samples of the days that the growth reports compare; other days' listings aren't read."""
    listings = read_table(spark, tables_dir, "file_listings")
    return gw.table_size_samples(gw.listed_on(listings, gw.lookback_days(AS_OF).values()))


def table_size_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample all listings into the size history, partitioned by sample date.

    A rerun for a date replaces that date's rows. Returns the rows of the sampled dates.
    """
    samples = size_samples(spark, tables_dir)
    history = publish_partitions(samples, f"{output_dir(spark)}/size_history", "sample_date")
    dates = samples.select("sample_date").distinct()
    return history.join(dates, "sample_date", "left_semi").select(
        "server", "sample_date", "schema_name", "table_name", "table_size")


def growth_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size today and at each look-back; top tables by yesterday's size."""
    return gw.growth_size(compared_samples(spark, tables_dir), AS_OF, TOP_N)


def growth_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth in MiB since each look-back; top tables by one-day growth."""
    return gw.growth_delta(compared_samples(spark, tables_dir), AS_OF, TOP_N)


def growth_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth as a percent of today's size; top tables by the one-day value."""
    return gw.growth_percent(compared_samples(spark, tables_dir), AS_OF, TOP_N)


def schema_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-schema growth over the last month."""
    return gw.schema_growth(size_samples(spark, tables_dir), AS_OF)


def fleet_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily job: sample all listings into the size history, then publish the growth reports.

    Writes the size, delta and percent reports and the schema report next to the history and
    returns the one-day growth (delta) report read from the stored history.
    """
    root = output_dir(spark)
    samples = size_samples(spark, tables_dir)
    history = publish_partitions(samples, f"{root}/size_history", "sample_date")
    run = new_run_dir(spark, "growth_reports")
    gw.growth_size(history, AS_OF, TOP_N).write.parquet(f"{run}/size")
    gw.growth_percent(history, AS_OF, TOP_N).write.parquet(f"{run}/percent")
    gw.schema_growth(history, AS_OF).write.parquet(f"{run}/schema")
    gw.growth_delta(history, AS_OF, TOP_N).write.parquet(f"{run}/delta")
    return spark.read.parquet(f"{run}/delta")


def largest_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest tables per server by bytes, in GiB."""
    return gw.largest_tables(read_table(spark, tables_dir, "file_listings"), LARGEST_N)


def key_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range used by each integer column of the payments table, with the bumped counter."""
    return gw.key_headroom(read_table(spark, tables_dir, "payments"), read_table(spark, tables_dir, "dump_lines"))


def index_selectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact selectivity of every index prefix of the payments table."""
    return gw.index_selectivity(read_table(spark, tables_dir, "payments"), dump_lines=read_table(spark, tables_dir, "dump_lines"))


def index_selectivity_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selectivity with HyperLogLog++ distinct counts, for very large tables."""
    return gw.index_selectivity(read_table(spark, tables_dir, "payments"), approx=True, dump_lines=read_table(spark, tables_dir, "dump_lines"))


def wide_column_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide char/varchar columns to turn into text types for an engine change."""
    return gw.wide_column_plan(read_table(spark, tables_dir, "dump_lines"))


# ----------------------------------------------------------------------------- transactions

def long_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions in the binary logs running at least a second."""
    return tx.long_transactions(read_table(spark, tables_dir, "binlog_lines"), 1)


def tracked_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletions on the tracked tables."""
    return tx.tracked_deletes(read_table(spark, tables_dir, "binlog_lines"), TRACKED_TABLES)


def trx_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of sampled transactions."""
    return tx.trx_severity(transactions(spark, tables_dir))


def trx_sample_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and waiting transactions beside each sample's counters."""
    lines = _status_lines(spark, tables_dir)
    marks = innodb_status.status_line_marks(lines)
    return tx.trx_sample_summary(innodb_status.innodb_transactions(lines, marks),
                                 innodb_status.innodb_counters(lines, marks))


def trx_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction monitor with its default filters."""
    return tx.trx_monitor(transactions(spark, tables_dir))


def trx_kill_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions running longer than a minute, at the first sample that crossed."""
    return tx.trx_kill_candidates(tx.trx_monitor(transactions(spark, tables_dir)), 60)


def lock_wait_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with old or many lock waits."""
    return tx.lock_wait_alerts(tx.trx_monitor(transactions(spark, tables_dir)), 20, 3)


def new_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New deadlocks and foreign key errors."""
    return tx.new_incidents(innodb_status.innodb_incident_sections(_status_lines(spark, tables_dir)))


def statement_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload profile by statement shape."""
    return tx.statement_shapes(statements(spark, tables_dir))


# ----------------------------------------------------------------------------- replication and series

def replication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch and apply lag per replica poll."""
    lines = _status_lines(spark, tables_dir)
    return se.replication_lag(replica_status.replica_polls(lines), replica_status.primary_polls(lines))


def slow_applies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches where a replica's applier stalled."""
    return se.slow_applies(replica_polls(spark, tables_dir), 10000)


def replica_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of each replica from its latest poll."""
    return se.replica_health(replica_polls(spark, tables_dir), AS_OF_TS, STALE_S)


def gtid_to_xid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Xid following each backup's highest GTID."""
    return se.gtid_to_xid(read_table(spark, tables_dir, "backup_catalog"), binlog_events(spark, tables_dir))


def compressible_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary log files that can be compressed."""
    return se.compressible_logs(read_table(spark, tables_dir, "binlog_files"), replica_polls(spark, tables_dir),
                                AS_OF_TS, 60)


def throttle_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pause and resume events for bulk jobs per cluster."""
    return se.throttle_transitions(replica_polls(spark, tables_dir), 600)


def progress_eta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent done and seconds left of table alterations."""
    return se.progress_eta(read_table(spark, tables_dir, "progress_polls"))


def progress_eta_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed minutes left of online schema changes."""
    return se.progress_eta_smoothed(read_table(spark, tables_dir, "progress_polls"))


def warmup_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each server's buffer pool was warm after a start."""
    return se.warmup_point(counters(spark, tables_dir))


def latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk latency statistics per probe run and period of 10 requests."""
    return se.latency_stats(read_table(spark, tables_dir, "io_probes"), 10)


def connection_saturation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak connections against the limit per server and day."""
    return se.connection_saturation(counters(spark, tables_dir), 20)


# ----------------------------------------------------------------------------- partitions

def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def _bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "partition_bounds")


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and highest key per partition of the payments table."""
    return pt.partition_profile(_payments(spark, tables_dir), _bounds(spark, tables_dir))


def partition_add_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions to add so every table reaches the planning horizon."""
    bounds = _bounds(spark, tables_dir)
    return pt.partition_add_plan(bounds, PARTITION_UNTIL, pt.partition_profile(_payments(spark, tables_dir), bounds))


def partition_drop_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions to drop before the cutoff, with their rows."""
    bounds = _bounds(spark, tables_dir)
    return pt.partition_drop_plan(bounds, DROP_CUTOFF, 5, pt.partition_profile(_payments(spark, tables_dir), bounds))


def partition_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OK, CRITICAL or UNKNOWN per partitioned table."""
    return pt.partition_coverage(_bounds(spark, tables_dir), AS_OF_TS, 7)


# ----------------------------------------------------------------------------- changes

def _versioned(spark: SparkSession, name: str) -> str:
    return f"{output_dir(spark)}/{name}"


def delete_with_undo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete failed payments with more than three attempts; publish the new version and undo log."""
    payments = _payments(spark, tables_dir)
    new, undo = ch.delete_with_undo(payments, (F.col("status") == "failed") & (F.col("attempts") > 3))
    root = _versioned(spark, "payments_delete")
    version = write_version(new, undo, root)
    return spark.read.parquet(f"{root}/versions/{version}/undo")


def update_with_undo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund euro payments; publish the new version and the undo log."""
    payments = _payments(spark, tables_dir)
    new, undo = ch.update_with_undo(payments, ["payment_id"], {"status": F.lit("refunded"),
                                                               "note": F.lit(None).cast("string")},
                                    F.col("currency") == "eur", context=["server"])
    root = _versioned(spark, "payments_update")
    version = write_version(new, undo, root)
    return spark.read.parquet(f"{root}/versions/{version}/undo")


def apply_undo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two updates in a row, then their undo logs replayed latest first: the table before both."""
    payments = _payments(spark, tables_dir)
    first, undo1 = ch.update_with_undo(payments, ["payment_id"], {"status": F.lit("refunded"),
                                                                  "note": F.lit(None).cast("string")},
                                       F.col("currency") == "eur")
    second, undo2 = ch.update_with_undo(first, ["payment_id"], {"status": F.lit("held")}, F.col("attempts") > 3)
    return ch.apply_undo(second, [ch.Undo("update", undo1, ("status", "note")),
                                  ch.Undo("update", undo2, ("status",))], "payment_id")


def replace_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace ``alpha`` in any letter case by ``omega`` in payment notes; publish the new version."""
    new, changed = ch.replace_ci(_payments(spark, tables_dir), "note", "aLpHa", "omega", "payment_id")
    root = _versioned(spark, "payments_replace_ci")
    write_version(new, None, root)
    return changed


def sql_dump_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT statements for one server's payments, also written as a text file in key order."""
    stmts = ch.sql_dump_statements(_payments(spark, tables_dir), "payments", "INSERT",
                                   F.col("server") == "db0001a", key="payment_id")
    path = new_run_dir(spark, "sql_dump")
    stmts.repartitionByRange("payment_id").sortWithinPartitions("payment_id").select("stmt").write.text(path)
    return stmts


# ----------------------------------------------------------------------------- backups and time travel

def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "backup_catalog")


def backup_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog report of all backups."""
    return bk.backup_inventory(_catalog(spark, tables_dir))


def latest_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest successful full backup per server."""
    return bk.latest_backup(_catalog(spark, tables_dir))


def backup_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness of full, incremental and dump backups per server."""
    return bk.backup_freshness(_catalog(spark, tables_dir), AS_OF)


def backups_since_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backup runs back to the latest finished full, per server."""
    return bk.backups_since_full(_catalog(spark, tables_dir))


def retention_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backups to purge by age, with children."""
    return bk.retention_by_age(_catalog(spark, tables_dir), AS_OF_TS, 7)


def retention_tiered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiered retention of full backups."""
    return bk.retention_tiered(_catalog(spark, tables_dir), AS_OF, 6)


def log_backup_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary log files still to save per server."""
    return bk.log_backup_plan(_catalog(spark, tables_dir), read_table(spark, tables_dir, "binlog_files"))


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_changes")


def current_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments after every change of the change log."""
    return bk.apply_changes(_payments(spark, tables_dir), bk._distinct_changes(_changes(spark, tables_dir)),
                            "payment_id")


def table_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inserted, changed or deleted between the snapshot and the current table."""
    return bk.table_delta(_payments(spark, tables_dir), current_payments(spark, tables_dir), "payment_id")


def consolidate_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily delta per key with the effect of the day's changes."""
    return bk.consolidate_deltas(_changes(spark, tables_dir), "payment_id")


def table_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments table as it was at the restore target."""
    return bk.table_as_of(_payments(spark, tables_dir), _changes(spark, tables_dir), "payment_id", PIT_TARGET)


# ----------------------------------------------------------------------------- privileges

def grant_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grant matrix of each account over its server's tables."""
    samples = size_samples(spark, tables_dir)
    latest = samples.groupBy("server").agg(F.max("sample_date").alias("sample_date"))
    tables = samples.join(latest, ["server", "sample_date"], "left_semi")
    return gr.grant_matrix(grant_rows(spark, tables_dir), tables)


def grant_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants and revokes that move accounts from 10.% to 10.0.%."""
    current = grant_rows(spark, tables_dir)
    return gr.grant_diff(current, gr.move_hosts(current, HOST_MAP))


# ----------------------------------------------------------------------------- log storage

def log_archive(spark: SparkSession, tables_dir: str, grain: str = "hour", keep: int = 7) -> DataFrame:
    """Store general-log records compressed in hourly (or daily) buckets, one folder per server
    and bucket, and return the bucket manifest; buckets beyond each server's ``keep`` newest
    are marked expired (listed, not deleted). A rerun overwrites only the buckets it writes."""
    entries = statements(spark, tables_dir, commands=general_log.ALL_COMMANDS).where(F.col("ts").isNotNull())
    records = entries.withColumn("bucket_start", F.date_trunc(grain, F.col("ts").cast("timestamp"))
                                 .cast("timestamp_ntz"))
    from pyspark.sql import Window
    newest = Window.partitionBy("server").orderBy(F.col("bucket_start").desc())
    run = new_run_dir(spark, "log_archive_manifests")
    (records.groupBy("server", "bucket_start").agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
     .withColumn("expired", F.row_number().over(newest) > keep).write.parquet(run))
    manifest = spark.read.parquet(run)
    # Making a folder takes longer than filling it, so folders are dealt over tasks by their number, not by bytes.
    tasks = manifest.count() // FOLDERS_PER_TASK + 1
    (records.repartition(tasks, "server", "bucket_start").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("server", "bucket_start").parquet(f"{output_dir(spark)}/log_archive"))
    return manifest


def thread_log_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regroup the general log by thread: write entries as text with each thread's entries
    contiguous and in order over the numbered output files, and report entries and first/last
    line per thread. A long thread is cut over several files, so no task holds all of it."""
    entries = statements(spark, tables_dir, commands=general_log.ALL_COMMANDS)
    order = F.struct("ts", "file", "line_no")
    manifest = entries.groupBy("server", "thread_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min_by(F.struct("file", "line_no", "ts"), order).alias("_f"),
        F.max_by(F.struct("file", "line_no", "ts"), order).alias("_l"))
    text = F.concat_ws("\t", F.col("server"), F.col("thread_id").cast("string"),
                       F.coalesce(F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.lit("")), "command", "text")
    (entries.orderBy("server", "thread_id", "ts", "file", "line_no").select(text.alias("value"))
     .write.text(new_run_dir(spark, "thread_log")))
    return manifest.select("server", "thread_id", "entries",
                           F.col("_f.file").alias("first_file"), F.col("_f.line_no").alias("first_line_no"),
                           F.col("_l.file").alias("last_file"), F.col("_l.line_no").alias("last_line_no"),
                           F.col("_f.ts").alias("first_ts"), F.col("_l.ts").alias("last_ts"))


# ----------------------------------------------------------------------------- restores, audit, conversion

def recoverable_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each full backup can be restored."""
    return rs.recoverable_spans(_catalog(spark, tables_dir))


def pit_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which restore requests their full can serve."""
    return rs.pit_coverage(_catalog(spark, tables_dir), read_table(spark, tables_dir, "restore_requests"))


def restore_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The steps of every restore request that can be served."""
    return rs.restore_chain(_catalog(spark, tables_dir), read_table(spark, tables_dir, "restore_requests"))


def restore_to_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments at the restore target, on every server whose backups reach it."""
    return rs.restore_to_point(_catalog(spark, tables_dir), _payments(spark, tables_dir), _changes(spark, tables_dir),
                               "payment_id", PIT_TARGET)


def dml_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risky statements of the query log."""
    return audit.dml_audit(statements(spark, tables_dir), read_table(spark, tables_dir, "dump_lines"),
                           read_table(spark, tables_dir, "table_stats"))


def convert_schema_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the schema dumps for InnoDB; write one dump per server and the log of replaced and skipped columns."""
    lines = read_table(spark, tables_dir, "dump_lines")
    plan = gw.wide_column_plan(lines, 200)
    root = new_run_dir(spark, "schema_conversion")
    plan.write.parquet(f"{root}/columns")
    converted = gw.convert_schema_dumps(lines, spark.read.parquet(f"{root}/columns"))
    (converted.repartition("server").sortWithinPartitions("server", "line_no").select("server", "line")
     .write.partitionBy("server").text(f"{root}/dumps"))
    return converted


def staged_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the listed tables; publish all targets as one new version and report old and new counts per table."""
    rows = read_table(spark, tables_dir, "import_rows")
    report = new_run_dir(spark, "import_reports")
    im.import_outcomes(rows).write.parquet(report)
    outcomes = spark.read.parquet(report)
    write_version(im.imported_tables(rows, outcomes), None, _versioned(spark, "imported_tables"))
    return outcomes
