"""Merging new rows or values into a keyed table, many at once, with undo logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.ordered import carry

CHUNK_ROWS = 1 << 14


def merge_values(table: DataFrame, values: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Set new values by key: ``(new_table, outcomes)``.

    ``values`` has the key and columns of ``table``; null leaves a column alone. Rows for one key combine. If
    they give a column two values, the key is refused and its row stays as it was. ``outcomes`` has one row
    per key named: ``outcome`` is missing, refused, updated or unchanged, ``changed`` lists the columns that differ, and
    ``before`` and ``after`` hold the whole row (null if missing). It's the undo log too; see ``undo_merge``. Rows of
    ``values`` without a key do nothing.
    """
    columns = [c for c in table.columns if c != key]
    given = [c for c in columns if c in values.columns]
    asked = values.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.min(c).alias(f"_new_{c}") for c in given],
        F.greatest(*[F.coalesce(F.min(c) != F.max(c), F.lit(False)) for c in given], F.lit(False)).alias("_refused"))
    found = asked.join(table.select(key, F.struct(*columns).alias("before")), key, "left")
    takes = [F.col(f"_new_{c}").isNotNull() & ~F.col(f"before.{c}").eqNullSafe(F.col(f"_new_{c}")) for c in given]
    changed = F.array_compact(F.array(*[F.when(t, F.lit(c)) for c, t in zip(given, takes)]))
    outcome = (F.when(F.col("before").isNull(), "missing").when(F.col("_refused"), "refused")
               .when(F.size("_changed") > 0, "updated").otherwise("unchanged"))
    after = F.struct(*[F.coalesce(F.col(f"_new_{c}").cast(table.schema[c].dataType), F.col(f"before.{c}")).alias(c) if c in given
                       else F.col(f"before.{c}").alias(c) for c in columns])
    outcomes = found.withColumn("_changed", changed).withColumn("outcome", outcome).select(
        key, "outcome", F.when(F.col("outcome") == "updated", F.array_join("_changed", ",")).alias("changed"),
        "before", F.when(F.col("outcome") == "updated", after).otherwise(F.col("before")).alias("after"))
    return _replaced(table, outcomes, key, "after"), outcomes


def undo_merge(table: DataFrame, outcomes: DataFrame, key: str) -> DataFrame:
    """The table before ``merge_values``."""
    return _replaced(table, outcomes, key, "before")


def _replaced(table: DataFrame, outcomes: DataFrame, key: str, state: str) -> DataFrame:
    updated = outcomes.where("outcome = 'updated'").select(key, state)
    return table.join(updated, key, "left_anti").unionByName(updated.select(key, f"{state}.*"))


def upsert_by_keys(table: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, group: str = "server") -> tuple[DataFrame, DataFrame]:
    """Upsert rows one after another into a table with several unique keys: ``(new_table, history)``.

    In order of the columns ``order``, each of ``rows`` displaces all rows of its ``group`` that are then in the table and share one of
    its ``keys``; a null key collides with none. Since every new row gets in, a row is displaced by the first
    later one that shares a key with it, so no chain of rows has to be followed. ``history`` has every row, old
    or new, with ``name`` (the new row's own id, null for old ones) and ``displaced_by``, the ``name`` of the row that displaced it.
    Rows of the table are never displaced by each other.
    """
    entry = F.struct(F.struct(*order).alias("place"), F.col(name).alias("by"))
    new = rows.select(*[c for c in table.columns if c in rows.columns], name, entry.alias("_entry"))
    part = F.floor(F.col(order[1]) / CHUNK_ROWS) if len(order) > 1 else F.lit(0)
    later = rows.select("*", entry.alias("_entry")).withColumn("_chunk", F.struct(F.col(order[0]).alias("first"), part.alias("part")))
    old = table
    for n, key in enumerate(keys):
        later = carry(later, [group, key], "_entry", {f"_next_{n}": F.col("_entry")}, forward=False, inclusive=False)
        # The first new row with its key displaces an old one.
        first = new.where(F.col(key).isNotNull()).groupBy(group, key).agg(F.min("_entry").alias(f"_next_{n}"))
        old = old.join(first, [group, key], "left")
    history = old.unionByName(later.select(*new.columns[:-1], *[f"_next_{n}" for n in range(len(keys))]), allowMissingColumns=True)
    following = [F.when(F.col(key).isNotNull(), F.col(f"_next_{n}")) for n, key in enumerate(keys)]
    history = history.withColumn("displaced_by", F.array_min(F.array_compact(F.array(*following)))["by"]).select(*table.columns, name, "displaced_by")
    return history.where("displaced_by is null").select(*table.columns), history


def undo_upsert(table: DataFrame, history: DataFrame, keys: Sequence[str], name: str, group: str = "server") -> DataFrame:
    """The table before ``upsert_by_keys``: without the new rows, and with the old ones that they displaced."""
    added = history.where(F.col(name).isNotNull() & F.col("displaced_by").isNull()).select(group, keys[0])
    lost = history.where(F.col(name).isNull() & F.col("displaced_by").isNotNull())
    return table.join(added, [group, keys[0]], "left_anti").select(*table.columns).unionByName(lost.select(*table.columns))
