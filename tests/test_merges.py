"""Merges of many values and rows against one-by-one versions."""

from __future__ import annotations

import random

from fleetscope.operators.merges import merge_values, undo_merge, undo_upsert, upsert_by_keys


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merged_values_and_refused_conflicts(spark):
    table = spark.createDataFrame([(i, "s", i * 10, None if i == 5 else "old") for i in range(1, 9)], "id bigint, server string, amount bigint, note string")
    values = [(1, 11, None), (1, None, "new"), (2, 21, None), (2, 22, "x"), (3, 30, "old"), (4, None, None), (5, None, ""), (6, 7, "a"), (6, 7, "a"), (7, None, "A"), (7, None, "a"), (99, 1, "b"), (None, 1, "c")]
    new, outcomes = merge_values(table, spark.createDataFrame(values, "id bigint, amount bigint, note string"), "id")
    got = {r.id: (r.outcome, r.changed, r.after and (r.after.amount, r.after.note)) for r in outcomes.collect()}
    assert got == {1: ("updated", "amount,note", (11, "new")), 2: ("refused", None, (20, "old")), 3: ("unchanged", None, (30, "old")),
                   4: ("unchanged", None, (40, "old")), 5: ("updated", "note", (50, "")), 6: ("updated", "amount,note", (7, "a")),
                   7: ("refused", None, (70, "old")), 99: ("missing", None, None)}
    assert _sorted(new.select("id", "amount", "note"))[:2] == [(1, 11, "new"), (2, 20, "old")]
    assert new.count() == 8 and _sorted(undo_merge(new, outcomes, "id")) == _sorted(table)


def test_upserts_with_two_keys_equal_a_serial_run(spark):
    rng = random.Random(9)
    code = lambda: rng.choice([None, *"abcdefgh", "A"])
    old = [(i, f"s{i % 2}", code()) for i in range(30)]
    new = [(rng.randrange(40), f"s{rng.randrange(3)}", code(), rng.randrange(4), n) for n in range(60)]
    table, displaced = [(*r, None) for r in old], {}
    for i, server, c, batch, n in sorted(new, key=lambda r: r[3:]):
        for r in [r for r in table if r[1] == server and (r[0] == i or (c is not None and r[2] == c))]:
            table.remove(r)
            displaced[r] = n
        table.append((i, server, c, n))
    before = spark.createDataFrame(old, "id bigint, server string, code string")
    after, history = upsert_by_keys(before, spark.createDataFrame(new, "id bigint, server string, code string, batch int, n int"), ["id", "code"], ["batch", "n"], "n")
    assert _sorted(after) == sorted((r[:3] for r in table), key=repr)
    assert {tuple(r)[:4]: r.displaced_by for r in history.collect()} == {r: displaced.get(r) for r in [*table, *displaced]}
    assert _sorted(undo_upsert(after, history, ["id", "code"], "n")) == _sorted(before)


def test_empty_merges(spark):
    table = spark.createDataFrame([(1, "s", "a")], "id bigint, server string, code string")
    none = spark.createDataFrame([], "id bigint, server string, code string, n int")
    assert _sorted(merge_values(table, none, "id")[0]) == _sorted(upsert_by_keys(table, none, ["id", "code"], ["n"], "n")[0]) == _sorted(table)
    assert upsert_by_keys(none.drop("n"), none, ["id"], ["n"], "n")[1].count() == 0
