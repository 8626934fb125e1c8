"""Staged imports on made-up tables."""

from __future__ import annotations

from fleetscope.operators import imports as im


def test_only_whole_loads_replace_their_table(spark):
    listed = [("good", 0), ("good", 0), ("broken", 3), ("broken", 0), ("unfinished", None), ("busy", 0), ("absent", 0), ("", 0)]
    held = [("good", "source", "new1"), ("good", "source", None), ("good", "source", "new1"), ("good", "target", "old"),
            ("broken", "source", "x"), ("broken", "target", "old"), ("unfinished", "source", "x"),
            ("busy", "staging", "left"), ("busy", "source", "x"), ("busy", "target", "old"), ("absent", "target", "old"),
            ("unlisted", "source", "x"), ("unlisted", "target", "old")]
    rows = [("s", "db", t, "manifest", status, None) for t, status in listed] + [("s", "db", t, p, None, b) for t, p, b in held]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)] + [(8, *rows[8])],
                               "row_id bigint, source string, schema_name string, table_name string, place string, "
                               "dump_status int, body string")
    outcomes = im.import_outcomes(df)
    assert {r.table_name: (r.status, r.old_rows, r.new_rows) for r in outcomes.collect()} == {
        "good": ("loaded", 1, 3), "broken": ("dump_failed", 1, 1), "unfinished": ("dump_failed", 0, 0),
        "busy": ("staging_in_use", 1, 1), "absent": ("missing", 1, 1), "": ("unnamed", 0, 0)}
    after = [(r.table_name, r.body) for r in im.imported_tables(df, outcomes).collect()]
    assert sorted(after, key=str) == sorted([("good", "new1"), ("good", None), ("good", "new1"), ("broken", "old"),
                                             ("busy", "old"), ("absent", "old"), ("unlisted", "old")], key=str)
