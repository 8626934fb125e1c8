"""Published tables and streams: inputs don't disturb each other, and tables may be folders of files."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetscope.functions.text import to_long
from fleetscope.plans import jobs
from fleetscope.plans.publish import publish_input, publish_partitions, read_published


def test_inputs_of_one_day_stay_side_by_side(spark, tmp_path):
    table = str(tmp_path / "events")
    rows = {name: spark.createDataFrame([("db1", "2024-03-01", name)], "server string, day string, body string") for name in "ab"}
    for name in "aba":
        assert [r.body for r in publish_input(rows[name], table, f"/in/{name}", ["server", "day"]).collect()] == [name]
    assert sorted(r.body for r in read_published(spark, table).collect()) == ["a", "b"]


def test_days_that_an_input_lost_are_gone(spark, tmp_path):
    table = str(tmp_path / "events")
    rows = spark.createDataFrame([("db1", "2024-03-01", "a"), ("db1", "2024-03-02", "b")], "server string, day string, body string")
    publish_input(rows, table, "/in", ["server", "day"])
    assert [tuple(r) for r in publish_input(rows.where("body = 'b'"), table, "/in", ["server", "day"]).collect()] == [("db1", "2024-03-02", "b")]
    assert [r.body for r in read_published(spark, table).collect()] == ["b"]
    assert publish_input(rows.where("false"), table, "/in", ["server", "day"]).collect() == []


def test_a_rerun_replaces_its_days_and_leaves_earlier_readers_their_files(spark, tmp_path):
    table = str(tmp_path / "history")
    made = lambda *rows: spark.createDataFrame(rows, "day string, size bigint").withColumn("day", F.col("day").cast("date"))
    content = lambda df: sorted((str(r.day), r.size) for r in df.collect())
    first = publish_partitions(made(("2024-03-01", 1), ("2024-03-02", 2), (None, 3)), table, "day")
    second = publish_partitions(made(("2024-03-02", 20), ("2024-03-03", 30)), table, "day")
    assert content(first) == [("2024-03-01", 1), ("2024-03-02", 2), ("None", 3)]
    assert content(second) == [("2024-03-01", 1), ("2024-03-02", 20), ("2024-03-03", 30), ("None", 3)]
    assert content(publish_partitions(made(("2024-03-09", 9)).where("false"), table, "day")) == content(second)


def test_archive_folders_are_written_by_many_tasks(spark, tmp_path):
    # A made-up log with one statement in each of 600 hours.
    hours = spark.range(600).select(F.lit("db1").alias("server"), F.lit("general.log").alias("file"), (F.col("id") + 1).alias("line_no"), F.concat(
        F.date_format(F.timestamp_seconds(F.lit(1709251200) + F.col("id") * 3600), "yyMMdd HH:mm:ss"), F.lit("\t    7 Query\tSELECT 1")).alias("line"))
    hours.write.parquet(f"{tmp_path}/in/querylog_lines.parquet")
    before = spark.conf.get("spark.fleetscope.output.dir")
    spark.conf.set("spark.fleetscope.output.dir", f"{tmp_path}/out")
    try:
        manifest = jobs.log_archive(spark, f"{tmp_path}/in")
    finally:
        spark.conf.set("spark.fleetscope.output.dir", before)
    assert manifest.count() == 600 and manifest.where("not expired").count() == 7
    files = list((tmp_path / "out" / "log_archive").glob("server=db1/bucket_start=*/part-*"))
    assert len({f.parent for f in files}) == len(files) == 600
    # A file's name begins with the number of the task that wrote it.
    assert len({f.name.split("-")[1] for f in files}) > 4


def test_long_numbers_parse_and_too_long_ones_are_null(spark):
    df = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",), (" -12 ",), ("x",)], "v string")
    assert [r[0] for r in df.select(to_long(F.col("v"))).collect()] == [9223372036854775807, None, -12, None]


BOUNDS = ("server string, schema_name string, table_name string, name string, position int, method string, expression string, "
          "description string")
