"""Batches of row changes, replayed by key in one pass.

Each batch is an ordered list of changes to the rows of one server's table. Applied one by one, every
change would need a plan of its own. Here, changes are dealt by the row they touch, and each row's states follow
from its own changes in order. Amounts read into variables link rows to each other; these links
are followed until every amount is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.ordered import carry, dense_index
from fleetscope.operators.changes import sql_literal
from fleetscope.session import ensure_checkpoint_dir

GROUP, KEY, READ = "server", "payment_id", "amount"
# Changes of one server that a task puts in order, and those of one row that a task replays.
CHUNK_CHANGES = 1 << 14


@dataclass
class Replay:
    """What a run of batches did."""

    table: DataFrame
    """The table after all committed changes."""
    audit: DataFrame
    """One row per change: its place, what it did and why it failed."""
    undo: DataFrame
    """One row per committed change that had an effect: the row before it and the columns it set."""


def _positions(requests: DataFrame) -> DataFrame:
    """Number each server's changes in order; ``nth`` counts within the batch, ``born`` its inserts so far."""
    numbered = dense_index(
        requests.withColumn("_order", F.struct("batch_id", "change_no", "change_id"))
        .withColumn("_chunk", F.struct("batch_id", F.floor(F.col("change_no") / CHUNK_CHANGES).alias("part"))),
        [GROUP], "_order", "position").drop("_order")
    first = numbered.groupBy(GROUP, "batch_id").agg(F.min("position").alias("_first"))
    placed = (numbered.join(first, [GROUP, "batch_id"]).withColumn("nth", F.col("position") - F.col("_first") + 1)
              .withColumn("_chunk", F.floor(F.col("position") / CHUNK_CHANGES)).drop("_first"))
    inserts = dense_index(placed.where("op = 'insert'").select(GROUP, "batch_id", "position", "_chunk"), [GROUP, "batch_id"], "position", "_turn")
    marked = placed.join(inserts.select(GROUP, "position", "_turn"), [GROUP, "position"], "left")
    return carry(marked, [GROUP, "batch_id"], "position", {"born": F.col("_turn")}).drop("_turn")


def _checked(ordered: DataFrame, required: Sequence[str]) -> DataFrame:
    """Adds ``source``, the change that read the variable, and the ``fault`` that can be told without looking at the table."""
    reads = ordered.where("op = 'set' and var is not null").groupBy(GROUP, "batch_id", "var").agg(F.min("position").alias("source"))
    joined = ordered.join(reads, [GROUP, "batch_id", "var"], "left")
    op, named = F.col("op"), F.col("var").isNotNull()
    lacking = F.concat_ws(", ", *[F.when(F.col(c).isNull() & ~(named & F.lit(c == READ)), F.lit(c)) for c in required])
    fault = (F.when(~F.coalesce(op.isin("insert", "update", "upsert", "delete", "set"), F.lit(False)), "unknown operation")
             .when((op == "insert") & F.col(KEY).isNotNull(), "an insert brings its own id")
             .when(F.col(KEY).isNull() & F.col("born").isNull(), "no id was generated before")
             .when((op == "set") & ~named, "no variable is named")
             .when((op == "set") & (F.col("source") < F.col("position")), "the variable is set twice")
             .when((op != "set") & named & (F.coalesce("source", F.lit(2**62)) > F.col("position")), "unknown variable")
             .when(op.isin("insert", "upsert") & (lacking != ""), F.concat(F.lit("missing: "), lacking)))
    return joined.withColumn("fault", fault)


def _settled(changes: DataFrame, faults: DataFrame, highest: DataFrame, commit_every: int) -> DataFrame:
    """Adds ``failed_at``, the first faulty change of the batch, whether the change was ``committed`` before it, and
    ``row_id``, the row that it touches."""
    first = faults.groupBy(GROUP, "batch_id").agg(F.min("nth").alias("failed_at"))
    saved = F.floor((F.col("failed_at") - 1) / commit_every) * commit_every if commit_every else F.lit(0)
    judged = changes.join(first, [GROUP, "batch_id"], "left").withColumn("committed", F.col("failed_at").isNull() | (F.col("nth") <= saved))
    # New ids go on from those of the batches before; discarded inserts leave no gap.
    batches = judged.groupBy(GROUP, "batch_id").agg(F.count_if(F.col("committed") & (F.col("op") == "insert")).alias("inserted"))
    before = F.sum("inserted").over(Window.partitionBy(GROUP).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
    start = batches.join(highest, GROUP, "left").select(GROUP, "batch_id", (F.coalesce("highest", F.lit(0)) + F.coalesce(before, F.lit(0))).alias("_start"))
    return judged.join(start, [GROUP, "batch_id"]).withColumn("row_id", F.coalesce(KEY, F.col("_start") + F.col("born"))).drop("_start")


def _with_base(changes: DataFrame, table: DataFrame) -> DataFrame:
    """The changes and, before them, the present state of the rows they touch."""
    touched = changes.select(GROUP, F.col("row_id").alias(KEY)).distinct()
    base = table.join(touched, [GROUP, KEY], "left_semi").withColumns(
        {"row_id": F.col(KEY), "op": F.lit("base"), "position": F.lit(0).cast("bigint"), "committed": F.lit(True)})
    return changes.unionByName(base, allowMissingColumns=True).withColumn("_chunk", F.floor(F.col("position") / CHUNK_CHANGES))


def _alive() -> Column:
    """What a change says about whether its row exists."""
    return F.when(F.col("op").isin("insert", "upsert", "base"), True).when(F.col("op") == "delete", False)


def _absent_reads(changes: DataFrame, table: DataFrame) -> DataFrame:
    """Changes that read a variable from a row which doesn't exist at that time."""
    read = changes.where("op = 'set'").select(GROUP, "row_id").distinct()
    known = changes.select(GROUP, "batch_id", "nth", "position", "op", "row_id", "committed").join(read, [GROUP, "row_id"], "left_semi")
    states = _with_base(known, table.select(GROUP, KEY))
    # A batch sees its own changes and what others have committed.
    own = carry(states, [GROUP, "batch_id", "row_id"], "position", {"_own": _alive()}, inclusive=False)
    both = carry(own, [GROUP, "row_id"], "position", {"_other": F.when(F.col("committed"), _alive())}, inclusive=False)
    return (both.where((F.col("op") == "set") & ~F.coalesce("_own", "_other", F.lit(False)))
            .select(GROUP, "batch_id", "nth", F.lit("the variable's row doesn't exist").alias("fault")))


def _amounts(reads: DataFrame) -> DataFrame:
    """``server, source, read``: the amount that each ``set`` has read.

    An amount may itself come from an ``earlier`` one. Each round follows twice as many of these steps as the one before.
    """
    reads = reads.checkpoint()
    while reads.where("earlier is not null").limit(1).count():
        before = reads.select(GROUP, F.col("source").alias("earlier"), F.col("read").alias("_read"), F.col("earlier").alias("_earlier"))
        reads = reads.join(before, [GROUP, "earlier"], "left").select(
            GROUP, "source", F.coalesce("_read", "read").alias("read"), F.col("_earlier").alias("earlier")).checkpoint()
    return reads.select(GROUP, "source", "read")


def _replayed(table: DataFrame, columns: Sequence[str], committed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new table and the undo log."""
    events = _with_base(committed, table)
    whole, fills = F.col("op").isin("base", "insert", "upsert", "delete"), F.col("op") == "update"
    values = {}
    for c in columns:
        # A struct tells a value that is null from none. An amount read into a variable is known by the change that read it.
        borrowed = F.col("var").isNotNull() & F.lit(c == READ)
        value = F.struct(F.when(~borrowed, F.col(c)).alias("v"), F.when(borrowed, F.col("source")).alias("from"))
        values[c] = F.when(whole | (fills & (F.col(c).isNotNull() | borrowed)), value)
    kept = events.select(GROUP, "row_id", "position", "_chunk", "change_id", "op", _alive().alias("now"), *[v.alias(f"new_{c}") for c, v in values.items()])
    states = carry(kept, [GROUP, "row_id"], "position", {"alive": F.col("now"), **{f"old_{c}": F.col(f"new_{c}") for c in columns}}, inclusive=False).checkpoint()
    read = _amounts(states.where("op = 'set'").select(
        GROUP, F.col("position").alias("source"), F.col(f"old_{READ}.v").alias("read"), F.col(f"old_{READ}.from").alias("earlier")))

    def resolved(rows: DataFrame, prefix: str) -> DataFrame:
        """The rows with plain values instead of structs."""
        joined = rows.withColumn("source", F.col(f"{prefix}{READ}.from")).join(read, [GROUP, "source"], "left")
        return joined.withColumns({f"{prefix}{c}": F.coalesce("read", f"{prefix}{c}.v") if c == READ else F.col(f"{prefix}{c}.v") for c in columns}).drop("source", "read")

    latest = F.struct(F.coalesce("now", "alive").alias("alive"), *[F.coalesce(f"new_{c}", f"old_{c}").alias(f"last_{c}") for c in columns])
    last = states.groupBy(GROUP, "row_id").agg(F.max_by(latest, "position").alias("last")).select(GROUP, "row_id", "last.*").where("alive")
    changed = resolved(last, "last_").select(*[F.col("row_id").alias(c) if c == KEY else F.col(c if c == GROUP else f"last_{c}").alias(c) for c in table.columns])
    untouched = table.join(committed.select(GROUP, F.col("row_id").alias(KEY)).distinct(), [GROUP, KEY], "left_anti").select(*table.columns)

    sets = F.array_compact(F.array(*[F.when(F.col(f"new_{c}").isNotNull(), F.lit(c)) for c in columns]))
    there = F.coalesce("alive", F.lit(False))
    effective = F.col("op").isin("insert", "upsert") | (there & ((F.col("op") == "delete") | ((F.col("op") == "update") & (F.size("columns") > 0))))
    undo = resolved(states.withColumn("columns", sets).where(effective), "old_").select(
        GROUP, "position", "change_id", "op", F.col("row_id").alias(KEY), there.alias("existed"), "columns", *[f"old_{c}" for c in columns])
    return untouched.unionByName(changed), undo


def replay_batches(table: DataFrame, requests: DataFrame, commit_every: int = 0, optional: Sequence[str] = ("account_code", "note")) -> Replay:
    """Apply batches of changes to a keyed table.

    ``table`` has ``server``, ``payment_id``, ``amount`` and other columns. ``requests`` has the same ones and
    ``change_id``, ``batch_id``, ``change_no``, ``op`` and ``var``. A server's batches run in order of ``batch_id`` and their
    changes in order of ``change_no``, each seeing those before:

    * ``insert`` adds a row with a new id, above all ids that the server's rows and upserts have.
    * ``upsert`` replaces the row with its id, or adds it.
    * ``update`` sets the columns that it fills; ``delete`` removes its row. Neither minds an absent row.
    * ``set`` reads the row's amount into the variable ``var``; other changes that name a ``var`` take that amount.

    Without a ``payment_id``, changes other than inserts mean the row that the batch inserted last. A faulty change
    discards its batch, or with ``commit_every`` what came after the last full group of so many changes. Faults are: unknown
    operations and variables, variables set twice or from an absent row, inserts with an id, and new rows that lack a
    value in a column that isn't ``optional``. Requests without a server or batch are left out, as are columns that the table lacks.
    """
    ensure_checkpoint_dir(table.sparkSession)
    columns = [c for c in table.columns if c not in (GROUP, KEY)]
    facts = requests.where(F.col(GROUP).isNotNull() & F.col("batch_id").isNotNull()).select("change_id", "batch_id", "change_no", GROUP, "op", "var", KEY, *columns)
    changes = _checked(_positions(facts), [c for c in columns if c not in optional]).checkpoint()
    highest = (table.select(GROUP, KEY).unionByName(facts.where("op = 'upsert'").select(GROUP, KEY))
               .groupBy(GROUP).agg(F.max(KEY).alias("highest"))).checkpoint()
    plain = changes.where("fault is not null").select(GROUP, "batch_id", "nth", "fault")
    absent = plain.limit(0)
    # Whether a row exists depends on which earlier batches failed. Each round settles at least one more batch of every server.
    while True:
        settled = _settled(changes, plain.unionByName(absent), highest, commit_every)
        found = _absent_reads(settled, table).checkpoint()
        if not found.exceptAll(absent).unionByName(absent.exceptAll(found)).limit(1).count():
            break
        absent = found
    settled = settled.checkpoint()
    new_table, undo = _replayed(table, columns, settled.where("committed"))
    late = absent.select(GROUP, "batch_id", "nth", F.col("fault").alias("_late"))
    effects = undo.select("change_id", F.when((F.col("op") == "upsert") & F.col("existed"), 2).otherwise(1).alias("_rows"))
    outcome = (F.when(F.col("committed"), "committed").when(F.col("nth") == F.col("failed_at"), "failed")
               .when(F.col("nth") < F.col("failed_at"), "rolled back").otherwise("skipped"))
    audit = (settled.join(late, [GROUP, "batch_id", "nth"], "left").join(effects, "change_id", "left").select(
        "change_id", GROUP, "batch_id", "change_no", "op", F.when(F.col("committed"), F.col("row_id")).otherwise(F.col(KEY)).alias(KEY),
        outcome.alias("outcome"), F.when(outcome == "failed", F.coalesce("fault", "_late")).alias("reason"), F.coalesce("_rows", F.lit(0)).alias("changed_rows")))
    return Replay(new_table, audit, undo)


def undo_statements(undo: DataFrame, table: DataFrame, name: str = "payments") -> DataFrame:
    """``server, step, change_id, stmt``: SQL that takes back an undo log, the newest change first.

    Run in order of ``step``, a server's statements restore its rows as they were, value by value.
    """
    def literal(c: str) -> Column:
        kind = table.schema[c].dataType.simpleString()
        value = F.col(c if c in (GROUP, KEY) else f"old_{c}")
        # Whole seconds would lose part of a time.
        return F.coalesce(F.date_format(value, "''yyyy-MM-dd HH:mm:ss.SSSSSS''"), F.lit("NULL")) if kind.startswith("timestamp") else sql_literal(value, kind)

    where = F.concat(F.lit(f" WHERE {KEY} = "), F.col(KEY).cast("string"), F.lit(";"))
    delete = F.concat(F.lit(f"DELETE FROM {name}"), where)
    insert = F.concat(F.lit(f"INSERT INTO {name} ({', '.join(table.columns)}) VALUES ("), F.concat_ws(", ", *[literal(c) for c in table.columns]), F.lit(");"))
    assigned = F.concat_ws(", ", *[F.when(F.array_contains("columns", c), F.concat(F.lit(f"{c} = "), literal(c))) for c in table.columns if c not in (GROUP, KEY)])
    update = F.concat(F.lit(f"UPDATE {name} SET "), assigned, where)
    op = F.col("op")
    steps = F.when(op == "insert", F.array(delete)).when(op == "delete", F.array(insert)).when(op == "update", F.array(update)).otherwise(
        F.when(F.col("existed"), F.array(delete, insert)).otherwise(F.array(delete)))
    rows = undo.select(GROUP, "position", "change_id", F.posexplode(steps).alias("part", "stmt"))
    ordered = rows.withColumn("_order", F.struct((-F.col("position")).alias("back"), "part")).withColumn("_chunk", -F.floor(F.col("position") / CHUNK_CHANGES))
    return dense_index(ordered, [GROUP], "_order", "step").select(GROUP, "step", "change_id", "stmt")
