"""The nightly partition run: archive old rows, verify, drop what is archived, add partitions ahead."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators import partitions as pt
from fleetscope.plans.publish import Journal



@dataclass(frozen=True)
class Policy:
    """What a partition run does: rows older than ``retention`` ``unit`` that match ``where`` are archived, at most ``most_dropped``
    partitions per server go, and new ones are added until ``until``."""

    as_of: str
    retention: int
    unit: str
    where: Column
    until: str
    most_dropped: int = 5


def partition_lifecycle(table: DataFrame, bounds: DataFrame, archive: DataFrame, policy: Policy, journal: Journal,
                        name: tuple[str, str] = ("shop", "payments"), key: str = "payment_id", ts: str = "created_at") -> DataFrame:
    """Run the partition lifecycle of one table on every server that has it partitioned; returns the partitions left.

    Steps, each finished before the next begins: ``archive`` (the archive with its missing rows), ``safe`` (whether a
    server's old partitions are fully archived), ``dropped``, ``planned``, ``table`` (without the dropped partitions' rows), ``partitions`` (the new
    catalog, with ``state`` added or kept and the rows held) and ``report`` (per server, what was archived, dropped, added or refused).
    Where the MAXVALUE partition holds rows, nothing is added. Servers without rows are never safe.
    """
    bounds = bounds.where((F.col("schema_name") == name[0]) & (F.col("table_name") == name[1]) & F.col("name").isNotNull())
    rules = (policy.as_of, policy.retention, policy.unit, policy.where)

    def archived() -> DataFrame:
        missing, _ = pt.archive_rows(table, archive, bounds, *rules, key=key, ts=ts)
        return archive.select(*table.columns, F.lit(False).alias("copied")).unionByName(missing.select(*table.columns, F.lit(True).alias("copied")))

    whole = journal.step("archive", archived)
    safe = journal.step("safe", lambda: pt.archive_verify(table, whole.drop("copied"), bounds, *rules, key=key, ts=ts))
    profile = journal.step("profile", lambda: pt.partition_profile(table, bounds, ts=ts, key=key, schema=name[0], table=name[1]))
    cutoff = pt.retention_cutoff(*rules[:3])
    dropped = journal.step("dropped", lambda: pt.partition_drop_plan(bounds, cutoff, policy.most_dropped, profile, name)
                           .join(safe.where("safe"), "server", "left_semi"))
    planned = journal.step("planned", lambda: pt.partition_add_plan(bounds, policy.until, profile, profile_table=name))
    refused = planned.where("status = 'refused'").select("server")
    added = planned.where("status = 'add'").join(refused, "server", "left_anti")
    # Partitions are dropped from the oldest on, so their rows lie below the highest dropped bound.
    ends = dropped.groupBy("server").agg(F.max("bound_ts").alias("_end"))
    left = journal.step("table", lambda: table.join(ends, "server", "left").where(F.col("_end").isNull() | (F.col(ts) >= F.col("_end"))).select(*table.columns))

    def layout() -> DataFrame:
        kept = pt.decoded_bounds(bounds).join(dropped.select("server", "name"), ["server", "name"], "left_anti").withColumn("state", F.lit("kept"))
        new = added.select("server", "schema_name", "table_name", "name", F.col("bound").alias("description"), F.col("bound_ts").alias("bound"), F.lit(False).alias("is_max"),
                           F.lit("added").alias("state")).join(kept.groupBy("server").agg(F.max("expression").alias("expression")), "server")
        both = kept.select(*new.columns).unionByName(new)
        order = Window.partitionBy("server").orderBy(F.col("bound").asc_nulls_last())
        placed = both.withColumn("position", F.row_number().over(order))
        held = pt.partition_profile(left, placed.drop("bound", "is_max"), ts=ts, key=key, schema=name[0], table=name[1])
        return placed.join(held.select("server", F.col("partition").alias("name"), "rows"), ["server", "name"]).select(
            "server", "name", F.col("position").cast("int"), F.col("bound").alias("bound_ts"), "state", F.col("rows").cast("bigint"))

    def report() -> DataFrame:
        count = lambda df, what: df.groupBy("server").agg(F.count("*").alias(what))
        out = bounds.select("server").distinct().join(safe.select("server", "safe"), "server", "left").withColumn("safe", F.coalesce("safe", F.lit(False)))
        for df, what in ((whole.where("copied"), "archived_rows"), (dropped, "dropped"), (added, "added"), (refused, "refused")):
            out = out.join(count(df, what), "server", "left").withColumn(what, F.coalesce(what, F.lit(0)))
        return out

    partitions = journal.step("partitions", layout)
    journal.step("report", report)
    return partitions
