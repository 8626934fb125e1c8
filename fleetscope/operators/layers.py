"""Layered backups of a keyed table: a full copy, coarse deltas and fine ones.

A piece taken at a time holds each row's last change since the piece before it in its layer. A restore takes the full,
the coarse pieces that reach furthest, then the fine ones after them; pieces too fresh to be finished are left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.ordered import running_max

# Log files of one server that a task orders.
CHUNK_FILES = 4


@dataclass(frozen=True)
class Layer:
    """Pieces taken each ``every`` (``day`` or ``hour``); they count as finished after so many minutes."""

    name: str
    every: str
    finished_after: int


LAYERS = (Layer("daily", "day", 60), Layer("hourly", "hour", 30))


def _timestamp(value: Column | str) -> Column:
    return (F.lit(value) if isinstance(value, str) else value).cast("timestamp_ntz")


def delta_pieces(changes: DataFrame, key: str, layer: Layer) -> DataFrame:
    """All pieces of a layer, told apart by ``taken_at``: the last change per key and piece, deletes included.

    A piece reaches, per server, up to the first change in log order whose time is not before ``taken_at``.
    Changes delivered twice count once.
    """
    logged = changes.dropDuplicates(["server", "file_seq", "pos"]).withColumn("_place", F.struct("file_seq", "pos")).withColumn(
        "_chunk", F.floor(F.col("file_seq") / CHUNK_FILES))
    reached = running_max(logged, ["server"], "_place", F.col("ts"), "_reached")
    step = F.make_dt_interval(days=F.lit(int(layer.every == "day")), hours=F.lit(int(layer.every == "hour")))
    taken = reached.withColumn("taken_at", F.date_trunc(layer.every, "_reached").cast("timestamp_ntz") + step)
    rest = [c for c in changes.columns if c != key]
    last = taken.groupBy("taken_at", key).agg(F.max_by(F.struct(*rest), F.struct("server", "_place")).alias("_last"))
    return last.select("taken_at", key, "_last.*")


def restore_layers(full: DataFrame, full_at: str, pieces: Sequence[tuple[Layer, DataFrame]], key: str, as_of: str) -> DataFrame:
    """The table that the layers give at ``as_of``, with ``layer`` and ``taken_at`` of the piece that each row comes from.

    ``pieces`` go from the coarsest layer to the finest. Each layer is used from where the one before ended up to its last finished piece.
    """
    start, used = _timestamp(full_at), []
    for layer, deltas in pieces:
        end = _timestamp(as_of) - F.make_dt_interval(mins=F.lit(layer.finished_after))
        used.append(deltas.where((F.col("taken_at") > start) & (F.col("taken_at") <= end)).withColumn("layer", F.lit(layer.name)))
        # A layer's pieces are taken without gaps, so its last one is the last full day or hour before the end.
        start = F.greatest(start, F.date_trunc(layer.every, end).cast("timestamp_ntz"))
    changes = reduce(DataFrame.unionByName, used)
    rest = [c for c in changes.columns if c != key]
    last = changes.groupBy(key).agg(F.max_by(F.struct(*rest), "taken_at").alias("_last")).select(key, "_last.*")
    kept = full.join(last.select(key), key, "left_anti").withColumn("layer", F.lit("full")).withColumn("taken_at", _timestamp(full_at))
    restored = last.where("op <> 'delete'").select(*[F.col(c).cast(full.schema[c].dataType).alias(c) for c in full.columns], "layer", "taken_at")
    return kept.select(*restored.columns).unionByName(restored)
