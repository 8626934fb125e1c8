"""Column expressions shared by the text readers and operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_long(col: Column, pattern: str, idx: int = 1) -> Column:
    """The ``idx`` group of ``pattern`` as a long; NULL when it does not match or parse."""
    return to_long(F.regexp_extract(col, pattern, idx))


def extract_str(col: Column, pattern: str, idx: int = 1) -> Column:
    """The ``idx`` group of ``pattern``; NULL when the line does not match."""
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, idx))


def to_long(col: Column) -> Column:
    """A string as a long; NULL when it is not a plain integer or does not fit."""
    return F.when(col.rlike(r"^\s*-?\d+\s*$"), F.trim(col).try_cast("bigint"))


def file_seq(file_col: Column) -> Column:
    """The numeric suffix of a log file name: ``mysql-bin.002919`` and ``mysql-bin.002919.gz`` give 2919."""
    return to_long(F.regexp_extract(file_col, r"\.(\d+)(\.[A-Za-z0-9]+)?$", 1))


def short_stamp(yymmdd: Column, hour: Column, minute: Column, second: Column) -> Column:
    """``YYMMDD`` plus clock parts as a zoneless timestamp (years 2000-2099)."""
    return F.make_timestamp_ntz(
        F.lit(2000) + F.substring(yymmdd, 1, 2).cast("int"),
        F.substring(yymmdd, 3, 2).cast("int"),
        F.substring(yymmdd, 5, 2).cast("int"),
        hour.cast("int"), minute.cast("int"), second.cast("int"))


def parse_ntz(col: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A text timestamp as ``timestamp_ntz``; NULL when it does not parse."""
    return F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")
