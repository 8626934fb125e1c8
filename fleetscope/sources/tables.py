"""Reading the fleet's tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_TABLES = ("binlog_lines", "querylog_lines", "status_lines", "dump_lines")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def path_below(url: Column, root: str) -> Column:
    """The part of a file's ``url`` below the folder ``root``, with escaped signs such as ``%20`` resolved."""
    folder = root.removeprefix("file:").rstrip("/") + "/"
    # In these urls, a plus sign stands for itself.
    plain = F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))
    return F.substring(plain, F.instr(plain, folder) + len(folder), F.length(plain))
