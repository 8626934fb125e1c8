"""Ordered scans that stay distributed when one file or key is huge.

Captured logs are numbered lines; most readers need, for every line, "the last header seen
so far in this file" or "the next marker after this line". A plain window partitioned by
file puts a whole file on one task. These helpers cut each ordered group into chunks (a
monotonic function of the ordering column, e.g. ``line_no div 2^18`` or the day of a
timestamp), run the window per chunk, and stitch chunk boundaries through a one-row-per-chunk
summary. The summary has one row per chunk, so it is small next to the data, and the big
side never moves a second time: it is already partitioned by ``keys + chunk``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_COL = "_chunk"
# Lines per chunk when scanning a file in line order.
DEFAULT_CHUNK_LINES = 1 << 18


def line_chunks(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Distinct lines of a ``(server, file, line_no, line)`` corpus, clustered by file chunk.

    Exact repeats (same server, file and line_no) count once. One shuffle, on
    ``(server, file, chunk)``; later per-chunk windows and the dedupe reuse it.
    """
    return (with_chunks(lines, chunk_lines).repartition("server", "file", CHUNK_COL)
            .dropDuplicates(["server", "file", CHUNK_COL, "line_no"]))


def with_chunks(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``lines`` with the chunk of each, repeats included and left where they are."""
    return lines.withColumn(CHUNK_COL, F.expr(f"line_no div {int(chunk_lines)}"))


def carry(df: DataFrame, keys: Sequence[str], order: str, values: dict[str, Column], *,
          chunk: str = CHUNK_COL, forward: bool = True, inclusive: bool = True, repeated: DataFrame | None = None) -> DataFrame:
    """Add, per row, the last non-null value of each expression in ``values``.

    ``forward=True`` looks back (rows at or before the current one in ``order``);
    ``forward=False`` looks ahead (the first non-null at or after). ``inclusive=False``
    excludes the current row. Works within ``keys``; ``chunk`` must be a column of ``df``
    that never decreases along ``order`` within ``keys``.
    To carry a nullable value with lag-like semantics, wrap it in a struct first.

    If ``df`` was gathered by chunk and freed of exact repeats, give the rows it came from as ``repeated``.
    Repeats don't change a chunk's summary, so it is then made before any row moves.
    """
    names = list(values)
    order_col = F.col(order) if forward else F.col(order).desc()
    if inclusive:
        frame = (Window.unboundedPreceding, Window.currentRow)
    else:
        frame = (Window.unboundedPreceding, -1)
    w = Window.partitionBy(*keys, chunk).orderBy(order_col).rowsBetween(*frame)
    local = df.select("*", *[F.last(values[n], ignorenulls=True).over(w).alias(f"_local_{n}") for n in names])

    # Value a chunk hands to the next one: its last (or first, going backwards) non-null value.
    edge = F.max_by if forward else F.min_by
    summary = ((df if repeated is None else repeated).select(*keys, chunk, order, *[values[n].alias(f"_v_{n}") for n in names])
               .groupBy(*keys, chunk)
               .agg(*[edge(F.col(f"_v_{n}"), F.when(F.col(f"_v_{n}").isNotNull(), F.col(order))).alias(f"_edge_{n}")
                      for n in names]))
    chunk_order = F.col(chunk) if forward else F.col(chunk).desc()
    wc = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    incoming = summary.select(*keys, chunk, *[F.last(f"_edge_{n}", ignorenulls=True).over(wc).alias(f"_in_{n}")
                                              for n in names])
    joined = local.join(incoming, on=[*keys, chunk], how="left")
    return joined.select(*df.columns, *[F.coalesce(F.col(f"_local_{n}"), F.col(f"_in_{n}")).alias(n) for n in names])


def previous_value(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str, *,
                   chunk: str = CHUNK_COL) -> DataFrame:
    """Lag by one row in ``order`` within ``keys``, stitched across chunks.

    Adds ``name`` (NULL on the first row) and ``<name>_exists`` (false on the first row), so a
    NULL previous value is told apart from no previous row. ``order`` must be unique within ``keys``.
    """
    wrapped = carry(df, keys, order, {name: F.struct(value.alias("v"))}, chunk=chunk, inclusive=False)
    return wrapped.withColumn(f"{name}_exists", F.col(name).isNotNull()).withColumn(name, F.col(name)["v"])


def join_lines(pairs: Column) -> Column:
    """Join an array of ``struct(line_no, line)`` in line order with newlines."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda x: x["line"]), "\n")


def dense_index(df: DataFrame, keys: Sequence[str], order: str, name: str, *, chunk: str = CHUNK_COL) -> DataFrame:
    """1-based position of each row in ``order`` within ``keys`` (``order`` unique within ``keys``).

    Numbered per chunk, then offset by the row counts of earlier chunks, so a key holding a
    large share of the rows is still numbered by many tasks.
    """
    local = df.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, chunk).orderBy(order)))
    counts = df.groupBy(*keys, chunk).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, chunk, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*keys, chunk])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_offset", "_local"))


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str, *, chunk: str = CHUNK_COL) -> DataFrame:
    """The largest value so far in ``order`` within ``keys``, the row's own included; chunks work as for ``carry``."""
    so_far = Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_local", F.max(value).over(so_far))
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    incoming = (df.groupBy(*keys, chunk).agg(F.max(value).alias("_most"))
                .select(*keys, chunk, F.max("_most").over(earlier).alias("_before")))
    return local.join(incoming, [*keys, chunk]).withColumn(name, F.greatest("_local", "_before")).drop("_local", "_before")


def numbered_with_previous(df: DataFrame, keys: Sequence[str], order: str, value: Column, number: str, previous: str, *,
                           chunk: str = CHUNK_COL) -> DataFrame:
    """`dense_index` and the row before's ``value`` (NULL on the first row) in one pass."""
    within = Window.partitionBy(*keys, chunk).orderBy(order)
    wrapped = F.struct(value.alias("v"))
    local = df.select("*", F.row_number().over(within).alias("_local"), F.lag(wrapped).over(within).alias("_before"))
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    incoming = (df.groupBy(*keys, chunk).agg(F.count(F.lit(1)).alias("_n"), F.max_by(wrapped, order).alias("_end"))
                .select(*keys, chunk, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                        F.last("_end").over(earlier).alias("_carried")))
    return local.join(incoming, [*keys, chunk]).select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias(number), F.coalesce("_before", "_carried")["v"].alias(previous))
