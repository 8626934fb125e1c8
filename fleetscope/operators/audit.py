"""Audit of logged statements: one row per statement and rule it breaks. Quoted text is masked first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.transactions import statement_shape
from fleetscope.sources.dumps import schema_table_lines, table_keys

# Statements that read or change rows, and those that only steer the session.
ROW_VERBS = ("select", "insert", "replace", "update", "delete")
SESSION_VERBS = ("set", "show", "use", "begin", "start", "commit", "rollback")
TABLE_RE = (r"^(?:update(?: low_priority)?(?: ignore)?|(?:insert|replace)(?: ignore)?(?: into)?|delete from|select .*? from)"
            r" (?:`?\w+`?\.)?`?(\w+)`?")
COMPARED_RE = r"`?([a-z_]\w*)`?\s*(?:=|<|>|!=|\b(?:in|like|between|is)\b)"
LONGEST = 65535
LARGE_ROWS = 10000


def table_indexes(dump_lines: DataFrame) -> DataFrame:
    """Per server and table (lower case): its primary key columns and the first column of every index."""
    column = F.lower("column_name")
    return (table_keys(schema_table_lines(dump_lines)).groupBy("server", F.lower("table_name").alias("table_name"))
            .agg(F.collect_set(F.when(F.col("key_name") == "PRIMARY", column)).alias("primary_columns"),
                 F.collect_set(F.when(F.col("seq") == 1, column)).alias("leading_columns")))


def _names(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(1))


def dml_audit(statements: DataFrame, dump_lines: DataFrame, table_stats: DataFrame) -> DataFrame:
    """Risky statements of a query log, one row per statement and rule.

    Rules: ``huge_text``, ``not_dml`` (neither rows nor session settings), ``missing_where``, ``or_in_where``,
    ``range_in_where``, ``not_in_update`` (other than NOT NULL), ``insert_select``, ``key_assignment`` (an update of
    a primary key column) and ``unindexed_filter`` (an update or delete whose filter names no index's first column;
    deletes only on tables of 10,000 rows or more, or of unknown size). The last two need the table in the schema dump.
    """
    text = F.lower(statement_shape(F.regexp_replace("text", r"(?s)/\*.*?\*/", " ")))
    queries = (statements.where(F.col("command") == "Query")
               .select("server", "file", "line_no", "ts", "thread_id", F.char_length("text").alias("chars"), text.alias("s"))
               .withColumn("verb", F.regexp_extract("s", r"^\(*(\w+)", 1))
               .withColumn("table_name", F.nullif(F.regexp_extract("s", TABLE_RE, 1), F.lit("")))
               .withColumn("filter", F.regexp_extract("s", r"\bwhere\b(.*)$", 1)))
    sizes = (table_stats.groupBy("server", F.lower("table_name").alias("table_name"))
             .agg(F.max("table_rows").alias("table_rows")))
    known = queries.join(table_indexes(dump_lines).join(sizes, ["server", "table_name"], "left"), ["server", "table_name"], "left")
    s, where, verb = F.col("s"), F.col("filter"), F.col("verb")
    changes = verb.isin("update", "delete")
    filtered = changes & (where != "")
    assigned = _names(F.regexp_extract(s, r"\bset\b(.*?)(?:\bwhere\b|$)", 1), r"(?:^|,)\s*(?:`?\w+`?\.)?`?(\w+)`?\s*=")
    large = (verb == "update") | (F.coalesce("table_rows", F.lit(LARGE_ROWS)) >= LARGE_ROWS)
    rules = {
        "huge_text": F.col("chars") > LONGEST,
        "not_dml": (verb != "") & ~verb.isin(*ROW_VERBS, *SESSION_VERBS),
        "missing_where": changes & ~s.rlike(r"\bwhere\b"),
        "or_in_where": filtered & where.rlike(r"\bor\b|&&|\|\|"),
        "range_in_where": filtered & where.rlike("[<>]"),
        "not_in_update": (verb == "update") & s.rlike(r"\bnot\b(?! null\b)"),
        "insert_select": verb.isin("insert", "replace") & s.rlike(r"\bselect\b"),
        "key_assignment": (verb == "update") & F.arrays_overlap(assigned, "primary_columns"),
        "unindexed_filter": filtered & large & ~F.arrays_overlap(_names(where, COMPARED_RE), "leading_columns"),
    }
    broken = F.array_compact(F.array(*[F.when(hit, F.lit(name)) for name, hit in rules.items()]))
    return known.select("server", "file", "line_no", "ts", "thread_id", "verb", "table_name", F.explode(broken).alias("rule"))
