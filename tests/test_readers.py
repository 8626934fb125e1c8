"""Log readers on small hand-written captures, and a chunked scan across chunk edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetscope.functions.ordered import carry, line_chunks, with_chunks

# Made-up decoded binlog text for the test, in the layout of the decoder's output.
BINLOG = [
    "DELIMITER /*!*/;",
    "# at 400",
    "#240105  9:03:04 server id 1  end_log_pos 470 CRC32 0x1 \tQuery\tthread_id=17",
    "SET TIMESTAMP=1704445384/*!*/;",
    "BEGIN",
    "/*!*/;",
    "# at 470",
    "#240105  9:03:05 server id 1  end_log_pos 530 CRC32 0x1 \tRows_query",
    "# DELETE FROM orders WHERE id = 7",
    "# at 530",
    "#240105  9:03:05 server id 1  end_log_pos 620 CRC32 0x1 \tTable_map: `shop`.`orders` mapped to number 9",
    "# at 620",
    "#240105  9:03:08 server id 1  end_log_pos 651 CRC32 0x1 \tXid = 88",
    "COMMIT/*!*/;",
    "# at 651",
    "#240105  9:03:09 server id 1  end_log_pos 700 CRC32 0x1 \tRotate to bin.000002  pos: 4",
]


def _lines(spark, texts, file="bin.000001"):
    rows = [("s1", file, i + 1, t) for i, t in enumerate(texts)]
    # A repeated row, as a re-shipped stretch would give.
    rows.append(rows[4])
    return spark.createDataFrame(rows, "server string, file string, line_no long, line string")


def test_carry_crosses_chunk_edges(spark):
    rows = [("s", "f", i, "H" if i in (3, 9) else "x") for i in range(1, 21)]
    df = spark.createDataFrame(rows, "server string, file string, line_no long, line string")
    marked = carry(line_chunks(df, chunk_lines=4), ["server", "file"], "line_no",
                   {"h": F.when(F.col("line") == "H", F.col("line_no"))})
    got = {r.line_no: r.h for r in marked.collect()}
    assert got == {i: (None if i < 3 else 3 if i < 9 else 9) for i in range(1, 21)}
    back = carry(line_chunks(df, chunk_lines=4), ["server", "file"], "line_no",
                 {"n": F.when(F.col("line") == "H", F.col("line_no"))}, forward=False, inclusive=False)
    got_back = {r.line_no: r.n for r in back.collect()}
    assert got_back == {i: (3 if i < 3 else 9 if i < 9 else None) for i in range(1, 21)}


def test_carried_values_ignore_repeats_and_cross_chunks(spark):
    # Marks on some lines of two files; every third line comes twice.
    marks = {("f", 1): 10, ("f", 8): 80, ("g", 0): 5}
    rows = [("s", file, n, str(marks.get((file, n), ""))) for file in "fg" for n in range(12)]
    lines = spark.createDataFrame(rows + rows[::3], "server string, file string, line_no bigint, line string")
    value = {"mark": F.when(F.col("line") != "", F.col("line").cast("int"))}
    for forward in (True, False):
        found = carry(line_chunks(lines, 3), ["server", "file"], "line_no", value, forward=forward, repeated=with_chunks(lines, 3))
        expected = {}
        for file in "fg":
            last = None
            for n in range(12) if forward else reversed(range(12)):
                last = expected[file, n] = marks.get((file, n), last)
        got = [((r.file, r.line_no), r.mark) for r in found.collect()]
        assert len(got) == 24 and dict(got) == expected
