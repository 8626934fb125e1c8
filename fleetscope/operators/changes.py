"""Reversible changes: delete, update, insert and upsert with an undo log, undo replay,
case-insensitive replace, SQL dumps and guarded change batches.

Every change returns ``(new_table, undo_log)`` and never modifies its input; predicates and
assignments are Spark ``Column`` expressions. Undo logs address rows by primary key, so an
undo is right even when the predicate used an updated column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.ordered import dense_index


class ChangeRefused(ValueError):
    """A change that must not run: unknown or key columns, duplicate keys, missing predicate."""


def _matches(where: Column) -> Column:
    return F.coalesce(where, F.lit(False))


def delete_with_undo(df: DataFrame, where: Column) -> tuple[DataFrame, DataFrame]:
    """Remove rows matching ``where`` (NULL does not match); the undo log holds each whole row."""
    if where is None:
        raise ChangeRefused("a delete needs a predicate")
    return df.where(~_matches(where)), df.where(_matches(where))


def update_with_undo(df: DataFrame, key: Sequence[str], assignments: Mapping[str, Column], where: Column,
                     context: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Set ``assignments`` on rows matching ``where``; the undo log holds the key, ``context``
    columns and ``old_<column>`` for each assigned column. Key and unknown columns are refused."""
    unknown = [c for c in assignments if c not in df.columns]
    if unknown:
        raise ChangeRefused(f"unknown columns: {unknown}")
    keyed = [c for c in assignments if c in key]
    if keyed:
        raise ChangeRefused(f"cannot assign key columns: {keyed}")
    hit = _matches(where)
    undo = df.where(hit).select(*key, *[c for c in context if c not in key],
                                *[F.col(c).alias(f"old_{c}") for c in assignments])
    new = df.select(*[F.when(hit, assignments[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                      if c in assignments else F.col(c) for c in df.columns])
    return new, undo


def insert_with_undo(df: DataFrame, rows: DataFrame, key: str, order: Sequence[str], group: str = "server",
                     step: int = 1, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` with generated auto-increment ids; the undo log deletes them by key.

    Per ``group``, ids are ``first + (i - 1) * step`` with ``first = 1 + the group's largest
    key`` and ``i`` the row's rank by ``order``. Ranks are computed per chunk of the first
    order column and offset by the rows of earlier chunks, so no group goes through one task.
    Rows that bring their own id, or ids already present, are refused.
    """
    if key in rows.columns:
        explicit = rows.where(F.col(key).isNotNull()).limit(1).count()
        if explicit:
            raise ChangeRefused("rows bring their own ids")
        rows = rows.drop(key)
    first = df.groupBy(group).agg((F.coalesce(F.max(key), F.lit(0)) + 1).alias("_first"))
    ordered = rows.withColumn("_ord", F.struct(*order)).withColumn("_chunk", F.col(order[0]))
    ranked = dense_index(ordered, [group], "_ord", "_i")
    with_ids = ranked.join(first, group, "left").withColumn(
        key, (F.coalesce(F.col("_first"), F.lit(1)) + (F.col("_i") - 1) * step).cast(df.schema[key].dataType))
    clash = with_ids.join(df.select(key), key, "left_semi").limit(1).count()
    if clash:
        raise ChangeRefused("generated ids collide with existing rows")
    new_rows = with_ids.select(*[F.col(c).cast(df.schema[c].dataType) if c in with_ids.columns
                                 else F.lit(None).cast(df.schema[c].dataType).alias(c) for c in df.columns])
    undo = with_ids.select(key, group, *[c for c in keep if c not in (key, group)])
    return df.unionByName(new_rows), undo


def replace_with_undo(df: DataFrame, rows: DataFrame, key: str, old_columns: Sequence[str],
                      context: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Upsert: each row of ``rows`` replaces the row with the same key. The undo log removes the
    new row and restores what it displaced: ``displaced`` and ``old_<column>`` values."""
    old = df.select(key, *[F.col(c).alias(f"old_{c}") for c in old_columns], F.lit(True).alias("displaced"))
    undo = (rows.select(key, *[c for c in context if c != key]).join(old, key, "left")
            .select(key, *[c for c in context if c != key], F.coalesce("displaced", F.lit(False)).alias("displaced"),
                    *[f"old_{c}" for c in old_columns]))
    incoming = rows.select(*[F.col(c).cast(df.schema[c].dataType) if c in rows.columns
                             else F.lit(None).cast(df.schema[c].dataType).alias(c) for c in df.columns])
    new = df.join(rows.select(key), key, "left_anti").unionByName(incoming)
    return new, undo


@dataclass
class Undo:
    """One change's undo log: ``kind`` is update, delete, insert or replace."""

    kind: str
    log: DataFrame
    columns: Sequence[str] = field(default_factory=tuple)


def apply_undo(df: DataFrame, undos: Sequence[Undo], key: str) -> DataFrame:
    """Replay undo logs, latest change first, to recover the table before the changes.

    Runs of update undos are folded into one join: per key and column the earliest change's
    before-value wins, and a column a change did not assign keeps its current value.
    """
    result = df
    pending: list[tuple[int, Undo]] = []

    def flush(table: DataFrame) -> DataFrame:
        if not pending:
            return table
        cols = sorted({c for _, u in pending for c in u.columns})
        parts = []
        for seq, u in pending:
            parts.append(u.log.select(key, F.lit(seq).alias("_seq"), *[
                (F.struct(F.col(f"old_{c}").cast(table.schema[c].dataType).alias("v")) if c in u.columns
                 else F.lit(None).cast(f"struct<v:{table.schema[c].dataType.simpleString()}>")).alias(f"_o_{c}")
                for c in cols]))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        earliest = union.groupBy(key).agg(*[
            F.min_by(F.col(f"_o_{c}"), F.when(F.col(f"_o_{c}").isNotNull(), F.col("_seq"))).alias(f"_o_{c}")
            for c in cols])
        joined = table.join(earliest, key, "left")
        restored = joined.select(*[
            F.when(F.col(f"_o_{c}").isNotNull(), F.col(f"_o_{c}.v")).otherwise(F.col(c)).alias(c) if c in cols
            else F.col(c) for c in table.columns])
        pending.clear()
        return restored

    for seq, u in reversed(list(enumerate(undos))):
        if u.kind == "update":
            pending.append((seq, u))
            continue
        result = flush(result)
        if u.kind == "delete":
            result = result.unionByName(u.log.select(*result.columns))
        elif u.kind == "insert":
            result = result.join(u.log.select(key), key, "left_anti")
        elif u.kind == "replace":
            others = [c for c in result.columns if c != key]
            lost = [c for c in others if f"old_{c}" not in u.log.columns]
            if lost:
                raise ChangeRefused(f"the undo log of the replace lacks the old values of {lost}")
            displaced = u.log.where("displaced").select(key, *[F.col(f"old_{c}").alias(c) for c in others])
            result = result.join(u.log.select(key), key, "left_anti").unionByName(displaced)
        else:
            raise ChangeRefused(f"unknown undo kind {u.kind}")
    return flush(result)


def _java_quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _java_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def replace_ci_column(col: Column, needle: str, replacement: str) -> Column:
    """Replace ``needle`` in ``col`` ignoring the case of ASCII letters, left to right without overlap."""
    if needle == "":
        return col
    return F.regexp_replace(col, "(?i)" + _java_quote(needle), _java_replacement(replacement))


def replace_ci(df: DataFrame, column: str, needle: str, replacement: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Table-wide literal find and replace ignoring ASCII letter case.

    Returns the new table and the changed rows ``(key, <column>_before, <column>_after)``.
    """
    after = replace_ci_column(F.col(column), needle, replacement)
    new = df.withColumn(column, after)
    changed = df.select(key, F.col(column).alias(f"{column}_before"), after.alias(f"{column}_after")) \
        .where(~F.col(f"{column}_before").eqNullSafe(F.col(f"{column}_after")))
    return new, changed


def sql_literal(col: Column, data_type: str) -> Column:
    """A typed SQL literal: NULL, plain numbers, quoted timestamps and escaped strings."""
    if data_type.startswith(("bigint", "int", "smallint", "tinyint", "decimal", "double", "float")):
        return F.coalesce(col.cast("string"), F.lit("NULL"))
    if data_type.startswith("timestamp"):
        return F.coalesce(F.concat(F.lit("'"), F.date_format(col, "yyyy-MM-dd HH:mm:ss"), F.lit("'")), F.lit("NULL"))
    if data_type == "date":
        return F.coalesce(F.concat(F.lit("'"), F.date_format(col, "yyyy-MM-dd"), F.lit("'")), F.lit("NULL"))
    if data_type == "boolean":
        return F.coalesce(col.cast("int").cast("string"), F.lit("NULL"))
    s = col.cast("string")
    for raw, escaped in (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        s = F.replace(s, F.lit(raw), F.lit(escaped))
    return F.coalesce(F.concat(F.lit("'"), s, F.lit("'")), F.lit("NULL"))


def sql_dump_statements(df: DataFrame, table: str, verb: str = "INSERT", where: Column | None = None,
                        key: str | None = None) -> DataFrame:
    """One ``INSERT`` (or ``REPLACE``) statement per row: ``(key, stmt)``."""
    if verb.upper() not in ("INSERT", "REPLACE"):
        raise ChangeRefused(f"unknown verb {verb}")
    rows = df if where is None else df.where(_matches(where))
    cols = ", ".join(rows.columns)
    values = F.concat_ws(", ", *[sql_literal(F.col(f.name), f.dataType.simpleString()) for f in rows.schema.fields])
    stmt = F.concat(F.lit(f"{verb.upper()} INTO {table} ({cols}) VALUES ("), values, F.lit(");"))
    return rows.select(*([key] if key else []), stmt.alias("stmt"))


@dataclass
class Change:
    """One statement of a change batch.

    ``op`` is delete, update, insert or replace. ``where`` and ``assignments`` are Columns;
    ``rows`` a DataFrame for insert and replace; ``variables`` names one-row lookups whose values
    the change may use, already bound into its Columns by the caller.
    """

    op: str
    where: Column | None = None
    assignments: Mapping[str, Column] | None = None
    rows: DataFrame | None = None
    label: str = ""


def change_batch(df: DataFrame, changes: Sequence[Change], key: str, dry_run: bool = False,
                 commit_every: int = 0, insert_order: Sequence[str] = ("file_seq", "pos"),
                 old_columns: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, list[Undo]]:
    """Apply ordered changes, each seeing the ones before, with an audit row per change.

    A change that is refused or fails discards the batch back to the last periodic commit (every
    ``commit_every`` changes; 0 means all or nothing). A dry run returns the table as it was, with
    the counts and undo logs of a real run. Lineage is cut at each commit with ``checkpoint()`` in the
    session's checkpoint folder. Returns ``(table, audit, undo_logs)``.
    """
    from fleetscope.session import ensure_checkpoint_dir

    spark = df.sparkSession
    committed = df
    current = df
    undos: list[Undo] = []
    committed_undos = 0
    audit: list[tuple[int, str, str, int, str]] = []
    failed = False
    for seq, ch in enumerate(changes, start=1):
        if failed:
            audit.append((seq, ch.op, ch.label, 0, "skipped"))
            continue
        try:
            if ch.op == "delete":
                new, log = delete_with_undo(current, ch.where)
                undo = Undo("delete", log)
            elif ch.op == "update":
                new, log = update_with_undo(current, [key], ch.assignments or {}, ch.where)
                undo = Undo("update", log, tuple((ch.assignments or {}).keys()))
            elif ch.op == "insert":
                new, log = insert_with_undo(current, ch.rows, key, list(insert_order))
                undo = Undo("insert", log)
            elif ch.op == "replace":
                new, log = replace_with_undo(current, ch.rows, key, old_columns or [c for c in current.columns
                                                                                       if c != key])
                undo = Undo("replace", log)
            else:
                raise ChangeRefused(f"unknown operation {ch.op}")
            affected = log.count()
        except (ChangeRefused, PySparkException) as exc:
            audit.append((seq, ch.op, ch.label, 0, f"error: {exc}"))
            failed = True
            current = committed
            del undos[committed_undos:]
            continue
        audit.append((seq, ch.op, ch.label, affected, "dry_run" if dry_run else "applied"))
        undos.append(undo)
        current = new
        if commit_every and seq % commit_every == 0 and not dry_run:
            ensure_checkpoint_dir(spark)
            current = current.checkpoint()
            committed = current
            committed_undos = len(undos)
            audit = [(s, o, lb, n, "committed" if st == "applied" else st) for s, o, lb, n, st in audit]
    if failed:
        audit = [(s, o, lb, n, "rolled_back" if st == "applied" else st) for s, o, lb, n, st in audit]
    result = df if dry_run else committed if failed else current
    audit_df = spark.createDataFrame(audit, "seq int, op string, label string, rows bigint, status string")
    return result, audit_df, undos
