"""Loading many tables at once: each goes to staging and is swapped in only if its load is whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE = ["source", "schema_name", "table_name"]


def import_outcomes(rows: DataFrame) -> DataFrame:
    """What becomes of each table of the manifest: ``source, schema_name, table_name, status, old_rows, new_rows``.

    ``rows`` has a row per listed table (``place`` manifest, with its ``dump_status``) and a row per table row
    at the source, in staging and at the target. The status is ``unnamed`` (a name is missing), ``staging_in_use``
    (an earlier load left rows there), ``dump_failed`` (any listing of the table has a status other than 0),
    ``missing`` (the source has no rows) or ``loaded``. Only ``loaded`` swaps the table, so all others keep
    their old rows. A table listed twice is loaded once. Repeated rows (same ``row_id``) count once.
    """
    place = F.col("place")
    per = rows.dropDuplicates(["row_id"]).groupBy(*TABLE).agg(
        F.count_if(place == "manifest").alias("_listed"),
        F.count_if((place == "manifest") & ~F.col("dump_status").eqNullSafe(F.lit(0))).alias("_failed"),
        F.count_if(place == "staging").alias("_staged"),
        F.count_if(place == "source").alias("_source"),
        F.count_if(place == "target").alias("old_rows"))
    unnamed = F.greatest(*[F.coalesce(F.trim(F.col(c)) == "", F.lit(True)) for c in TABLE])
    status = (F.when(unnamed, "unnamed").when(F.col("_staged") > 0, "staging_in_use")
              .when(F.col("_failed") > 0, "dump_failed").when(F.col("_source") == 0, "missing").otherwise("loaded"))
    return (per.where(F.col("_listed") > 0).withColumn("status", status)
            .select(*TABLE, "status", "old_rows",
                    F.when(F.col("status") == "loaded", F.col("_source")).otherwise(F.col("old_rows")).alias("new_rows")))


def imported_tables(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The rows of every target after the import: ``source, schema_name, table_name, row_id, body``."""
    loaded = outcomes.where(F.col("status") == "loaded").select(*[F.col(c).alias(f"_{c}") for c in TABLE])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TABLE]
    held = rows.where(F.col("place").isin("source", "target")).dropDuplicates(["row_id"])
    new = held.where(F.col("place") == "source").join(loaded, same, "left_semi")
    old = held.where(F.col("place") == "target").join(loaded, same, "left_anti")
    return new.unionByName(old).select(*TABLE, "row_id", "body")
