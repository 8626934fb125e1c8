"""Writing job results: idempotent partitioned tables and versioned tables with an undo log.

Parquet has no transactions, so a versioned table is a folder per version plus a small table of
finished versions. Each version is appended there last, and readers take the newest: they see a
table before or after a change, never in between. This assumes one writer per table.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

FINISHED = "version string, written bigint"


def publish_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Publish ``df`` in the table at ``path``, replacing the partitions it holds, and return the whole table.

    Other partitions stay. Each run writes files of its own and then enters its partitions as current, so
    whoever reads the table at that time keeps the files they began with.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex[:16]
    versions, current = f"{path}/versions", f"{path}/current"
    df.hint("rebalance", partition_by).write.option("compression", "zstd").partitionBy(partition_by).parquet(f"{versions}/version={version}")
    reader = spark.read.option("basePath", versions).schema(StructType([*df.schema, StructField("version", StringType())]))
    held = reader.parquet(f"{versions}/version={version}").select(partition_by, "version").distinct()
    append_rows(held.withColumn("written", F.lit(time.time_ns())).coalesce(1), current)
    # A run that finishes meanwhile doesn't change what this one returns for its own partitions.
    newest = F.max_by("version", F.struct(F.col("version") == version, "written"))
    kept = [tuple(r) for r in spark.read.parquet(current).groupBy(partition_by).agg(newest).collect()]
    kept_rows = spark.createDataFrame(kept, held.schema).withColumnsRenamed({partition_by: "_part", "version": "_version"})
    rows = reader.parquet(*[f"{versions}/version={v}" for v in sorted({version, *(v for _, v in kept)})])
    same = (F.col("version") == F.col("_version")) & F.col(partition_by).eqNullSafe(F.col("_part"))
    return rows.join(F.broadcast(kept_rows), same, "left_semi").select(*df.columns)


def publish_input(df: DataFrame, path: str, source: str, partition_by: Sequence[str]) -> DataFrame:
    """Publish the rows made from the input at ``source`` in the table at ``path`` and return just them.

    Each run replaces all earlier rows of its input, also on days that the input no longer has. Rows of other
    inputs stay; ``read_published`` reads them together. Rows are gathered by partition before writing, and
    large partitions are split over tasks.
    """
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    root = f"{path}/input={name}"
    version = write_version(df.hint("rebalance", *partition_by), None, root, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/versions/{version}/table").select(*df.columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of all inputs of a published table."""
    finished = spark.read.option("basePath", path).schema(f"{FINISHED}, input string").parquet(f"{path}/input=*/finished")
    current = finished.groupBy("input").agg(F.max_by("version", "written").alias("version")).collect()
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{path}/input={r['input']}/versions/{r['version']}/table") for r in current])


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``."""
    df.write.mode("append").parquet(path)


def write_version(new_table: DataFrame, undo: DataFrame | None, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write a new version of a table and its undo log, then make it the current one."""
    version = uuid.uuid4().hex[:16]
    new_table.write.mode("errorifexists").option("compression", "zstd").partitionBy(*partition_by).parquet(f"{root}/versions/{version}/table")
    if undo is not None:
        undo.write.mode("errorifexists").parquet(f"{root}/versions/{version}/undo")
    spark = new_table.sparkSession
    append_rows(spark.createDataFrame([(version, time.time_ns())], FINISHED).coalesce(1), f"{root}/finished")
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest finished version; None when there is none yet."""
    try:
        finished = spark.read.schema(FINISHED).parquet(f"{root}/finished")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return finished.agg(F.max_by("version", "written")).first()[0]


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of a versioned table; None when there is none yet."""
    version = current_version(spark, root)
    return None if version is None else spark.read.parquet(f"{root}/versions/{version}/table")


class Journal:
    """Finished steps of one run of a job, kept in the folder ``root``.

    A step's result is written to a new folder and then entered, so a rerun goes on after the last finished step
    and changes nothing before it. One run at a time may use a journal.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def step(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The stored result of step ``name``, made by ``make`` if no earlier run has finished it."""
        root = f"{self.root}/{name}"
        if current_version(self.spark, root) is None:
            write_version(make(), None, root)
        return read_current(self.spark, root)


def files_id(tables: Sequence[DataFrame]) -> str:
    """Names the files that ``tables`` are read from, as they are now: a changed or rewritten file gives another name."""
    facts = F.struct(*[f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")])
    files = reduce(DataFrame.unionByName, [t.select(F.xxhash64(facts).alias("file")) for t in tables]).distinct()
    # Sums of halves can't overflow.
    total = files.agg(F.sum(F.shiftrightunsigned("file", 32)), F.sum(F.col("file").bitwiseAND(0xFFFFFFFF))).first()
    return f"{total[0] or 0:x}-{total[1] or 0:x}"
