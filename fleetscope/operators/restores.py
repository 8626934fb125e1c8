"""Restore planning over the backup catalog: how far each full backup reaches, which steps lead to a
target, and the table as it was at that point.

A full, or an incremental by the same tool on top of it, restores exactly the moment it ended. From
there binary log pieces lead on, as long as no log file is missing between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.text import file_seq, parse_ntz, to_long
from fleetscope.operators.backups import table_as_of

POSITION_RE = r"^[^:]+\.(\d+):(\d+)$"
TARGET = ["target_ts", "target_seq", "target_pos"]


def _state_ts() -> Column:
    return F.coalesce(F.col("binlog_last_ts") + F.expr("interval 1 second"), F.col("end_time"))


def _finished(backups: DataFrame, level: int) -> DataFrame:
    return backups.where((F.col("level") == level) & (F.col("status") == 0) & F.col("end_time").isNotNull())


def _log_pieces(backups: DataFrame) -> DataFrame:
    """Successful binary log pieces with known files, by the full they belong to."""
    return (backups.where((F.col("level") == 3) & (F.col("status") == 0))
            .select(F.col("ref_full_backup").alias("full_uuid"), "uuid", "start_time", "bulocation", "binlog_last_ts",
                    file_seq(F.col("binlog_first")).alias("first_seq"), file_seq(F.col("binlog_last")).alias("last_seq"))
            .dropna(subset=["first_seq", "last_seq", "binlog_last_ts"]))


def _chained(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``reached``, the log file reached before each piece, and ``linked``: no file is missing up to it.

    ``base_seq`` is the file the chain starts from. A full has a few dozen pieces, so one window takes them.
    """
    order = Window.partitionBy(*keys).orderBy("start_time", "uuid")
    earlier = F.max("last_seq").over(order.rowsBetween(Window.unboundedPreceding, -1))
    chained = pieces.withColumn("reached", F.when(F.col("base_seq").isNotNull(), F.greatest("base_seq", earlier)))
    gap = ~F.coalesce(F.col("first_seq") <= F.col("reached") + 1, F.lit(False))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return chained.withColumn("linked", ~F.max(gap).over(so_far))


def recoverable_spans(backups: DataFrame) -> DataFrame:
    """The span of time each full can be restored to, and the log file missing where its pieces break off."""
    fulls = _finished(backups, 0).select("uuid", "server", _state_ts().alias("from_ts"),
                                         file_seq(F.col("binlog_file")).alias("base_seq"))
    pieces = _log_pieces(backups).join(fulls.select(F.col("uuid").alias("full_uuid"), "base_seq"), "full_uuid")
    reach = _chained(pieces, ["full_uuid"]).groupBy(F.col("full_uuid").alias("uuid")).agg(
        F.count_if("linked").alias("pieces"), F.max(F.when(F.col("linked"), F.col("binlog_last_ts"))).alias("last_ts"),
        F.min(F.when(~F.col("linked"), F.col("reached") + 1)).alias("gap_file"))
    return fulls.join(reach, "uuid", "left").select(
        "uuid", "server", "from_ts", F.greatest("from_ts", "last_ts").alias("to_ts"),
        F.coalesce("pieces", F.lit(0)).cast("bigint").alias("pieces"), F.col("gap_file").cast("bigint").alias("gap_file"))


def parse_targets(requests: DataFrame) -> DataFrame:
    """Add the target as ``target_ts``, or as ``target_seq`` and ``target_pos``; all NULL when malformed."""
    target = F.trim("target")
    at = target.rlike(POSITION_RE)
    return requests.select(
        "*", parse_ntz(F.regexp_replace(target, "^(.{10})T", "$1 ")).alias("target_ts"),
        F.when(at, to_long(F.regexp_extract(target, POSITION_RE, 1))).alias("target_seq"),
        F.when(at, to_long(F.regexp_extract(target, POSITION_RE, 2))).alias("target_pos"))


class RestorePlan(NamedTuple):
    """``steps``: backups and pieces to restore in turn; ``verdicts``: one row per request and full with the last step."""

    steps: DataFrame
    verdicts: DataFrame


def plan_restores(backups: DataFrame, wanted: DataFrame) -> RestorePlan:
    """How to reach each target of ``wanted`` (``request_id, full_uuid`` and the parsed target) from its full.

    Incrementals that end by the target are restored too. The log pieces start behind the last of them and
    stop at the first one that holds the target. Targets out of reach have no steps and no verdict.
    """
    keys = ["request_id", "full_uuid"]
    facts = ["uuid", "level", "start_time", "bulocation", _state_ts().alias("state_ts"),
             file_seq(F.col("binlog_file")).alias("state_seq"), F.coalesce("binlog_position", F.lit(0)).alias("state_pos")]
    fulls = _finished(backups, 0)
    tools = fulls.select(F.col("uuid").alias("full_uuid"), "backup_tool")
    increments = _finished(backups, 1).withColumnRenamed("ref_full_backup", "full_uuid").join(tools, ["full_uuid", "backup_tool"])
    states = fulls.select(F.col("uuid").alias("full_uuid"), *facts).unionByName(increments.select("full_uuid", *facts))
    here, there = F.struct("state_seq", "state_pos"), F.struct(F.col("target_seq"), F.col("target_pos"))
    by_time = F.col("target_ts").isNotNull()
    in_time = F.when(by_time, F.col("state_ts") <= F.col("target_ts")).otherwise(F.col("state_seq").isNotNull() & (here <= there))
    exact = F.when(by_time, F.col("state_ts") == F.col("target_ts")).otherwise(here == there)
    targets = wanted.select(*keys, *TARGET).where(by_time | F.col("target_seq").isNotNull())
    restored = targets.join(states, "full_uuid").where(in_time)
    base = restored.groupBy(*keys, *TARGET).agg(
        F.max_by(F.struct("uuid", F.col("state_seq").alias("seq"), exact.alias("exact")), F.struct("state_ts", "start_time", "uuid")).alias("b"),
        F.min("level").alias("lowest")).where(F.col("lowest") == 0)
    pieces = (base.where(~F.col("b.exact")).select(*keys, *TARGET, F.col("b.seq").alias("base_seq"))
              .join(_log_pieces(backups), "full_uuid").where(F.col("last_seq") >= F.col("base_seq")))
    holds = F.when(by_time, F.col("binlog_last_ts") >= F.col("target_ts")).otherwise(F.col("last_seq") >= F.col("target_seq"))
    linked = _chained(pieces, keys).where("linked").withColumn("place", F.struct("start_time", "uuid"))
    last = linked.where(holds).groupBy(*keys).agg(F.min("place").alias("last"))
    verdicts = (base.where("b.exact").select(*keys, F.col("b.uuid").alias("covering_uuid"))
                .unionByName(last.select(*keys, F.col("last.uuid").alias("covering_uuid"))))
    shown = [*keys, "uuid", "level", "start_time", "bulocation"]
    steps = restored.select(*shown).join(verdicts.select(*keys), keys, "left_semi").unionByName(
        linked.withColumn("level", F.lit(3)).join(last, keys).where(F.col("place") <= F.col("last")).select(*shown))
    return RestorePlan(steps, verdicts)


def pit_coverage(backups: DataFrame, requests: DataFrame) -> DataFrame:
    """Whether the full of each request reaches its target, and the backup or log piece that does.

    ``reason`` is ``reached``, ``malformed target``, ``unknown full`` or ``out of reach``; in the last case
    ``other_full`` names the server's latest full that does reach the target, if any.
    """
    fulls = _finished(backups, 0).select(F.col("uuid").alias("full_uuid"), "server", "start_time")
    asked = parse_targets(requests).join(fulls, "full_uuid", "left")
    judged = asked.join(plan_restores(backups, asked).verdicts, ["request_id", "full_uuid"], "left")
    missed = judged.where(F.col("covering_uuid").isNull() & F.col("server").isNotNull()).select("request_id", "server", *TARGET)
    others = missed.join(fulls, "server")
    found = (plan_restores(backups, others).verdicts.join(fulls, "full_uuid").groupBy("request_id")
             .agg(F.max_by("full_uuid", F.struct("start_time", "full_uuid")).alias("other_full")))
    reason = (F.when(F.col("covering_uuid").isNotNull(), "reached")
              .when(F.coalesce(F.col("target_ts").cast("string"), F.col("target_seq").cast("string")).isNull(), "malformed target")
              .when(F.col("server").isNull(), "unknown full").otherwise("out of reach"))
    return judged.join(found, "request_id", "left").select(
        "request_id", "full_uuid", "server", "target", reason.alias("reason"), "covering_uuid", "other_full")


def restore_chain(backups: DataFrame, requests: DataFrame) -> DataFrame:
    """What to restore, in order, for each request whose target its full reaches: the full, incrementals, log pieces."""
    steps = plan_restores(backups, parse_targets(requests)).steps
    turn = Window.partitionBy("request_id").orderBy("level", "start_time", "uuid")
    return steps.select("request_id", F.row_number().over(turn).alias("step"), "uuid", "level", "start_time", "bulocation")


def restore_to_point(backups: DataFrame, base: DataFrame, changes: DataFrame, key: str, target: str) -> DataFrame:
    """The table at ``target`` on every server whose backups reach it, with the full and last piece to use.

    Of several fulls that reach the target the latest is taken. Servers without one have no rows.
    """
    fulls = _finished(backups, 0).select(F.col("uuid").alias("full_uuid"), "server", "start_time")
    wanted = parse_targets(fulls.select(F.lit(1).alias("request_id"), "full_uuid", F.lit(target).alias("target")))
    chosen = (plan_restores(backups, wanted).verdicts.join(fulls, "full_uuid").groupBy("server")
              .agg(F.max_by(F.struct("full_uuid", "covering_uuid"), F.struct("start_time", "full_uuid")).alias("c"))
              .select("server", "c.full_uuid", "c.covering_uuid"))
    return table_as_of(base, changes, key, target).join(chosen, "server").select(*base.columns, "full_uuid", "covering_uuid")
