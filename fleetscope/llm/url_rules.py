"""Judging urls by allow and block rules for hosts and paths.

A rule covers its host and all subdomains, but only paths that start with its own. So a url meets the
rules of its host and of each domain above it. Within a domain, all that a rule covers lies in one
interval behind the rule's path: urls and rules are sorted together by path and swept once. On the
way, each level of nesting remembers the last rule opened on it: a stack of the rules that may still
be active. A url takes the longest rule that covers it in any of its domains.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """What to do with urls on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


EXAMPLE_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
                 Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _parents(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow",
               urls_per_task: int = 1_000_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` has the columns of `Rule`. The longest rule that fits wins (host and path together;
    of equals, the one with the longer host; of repeated ones, the smaller verdict). Where none fits, ``rule`` is null and
    ``verdict`` is ``otherwise``. A url that is null or has no ``://`` has an empty host and path,
    which no rule fits. Repeated pages each get their verdict; existing columns of the four names
    are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    judged = pages.select("*", host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rules = rules.select("verdict", F.translate("host", UPPER, LOWER).alias("domain"), F.col("path").alias("prefix")).where(
        F.col("domain").isNotNull() & F.col("prefix").isNotNull()).groupBy("domain", "prefix").agg(F.min("verdict").alias("verdict"))
    # A url meets the rules of each domain above it, so it is swept once per domain that has any.
    urls = (judged.select("host", "path").distinct().select("host", "path", F.explode(_parents(F.col("host"))).alias("domain"))
            .join(rules.select("domain").distinct(), "domain", "left_semi"))
    # A domain with very many urls is swept in several parts; each part has all rules of the domain.
    parts = urls.groupBy("domain").agg(F.ceil(F.count(F.lit(1)) / urls_per_task).cast("int").alias("parts"))
    nested = _with_depth(rules)
    deepest = nested.agg(F.max("depth")).first()[0] or 0
    opening = (nested.join(parts, "domain").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("domain", "part", F.col("prefix").alias("key"), "depth", F.struct("prefix", "verdict").alias("opens"),
                       F.lit(None).cast("string").alias("host")))
    passing = (urls.join(parts, "domain").select(
        "domain", F.pmod(F.xxhash64("host", "path"), F.col("parts")).cast("int").alias("part"), F.col("path").alias("key"),
        F.lit(None).cast("int").alias("depth"), F.lit(None).cast("struct<prefix:string,verdict:string>").alias("opens"), "host"))
    swept = Window.partitionBy("domain", "part").orderBy("key", F.col("opens").isNull())
    stack = [F.last(F.when(F.col("depth") == d, F.col("opens")), ignorenulls=True).over(swept).alias(f"_level{d}")
             for d in range(deepest + 1)]
    seen = opening.unionByName(passing).select("*", *stack).where(F.col("host").isNotNull())
    active = F.coalesce(*[F.when(F.startswith(F.col("key"), F.col(f"_level{d}")["prefix"]), F.col(f"_level{d}"))
                          for d in reversed(range(deepest + 1))])
    best = (seen.select("host", F.col("key").alias("path"), "domain", active.alias("hit")).where(F.col("hit").isNotNull())
            .select("host", "path", F.struct((F.char_length("domain") + F.char_length("hit.prefix")).alias("length"),
                                             F.char_length("domain").alias("on_host"), F.concat("domain", "hit.prefix").alias("rule"),
                                             "hit.verdict").alias("hit"))
            .groupBy("host", "path").agg(F.max("hit").alias("hit")))
    return (judged.join(best, ["host", "path"], "left")
            .select(*pages.columns, "host", "path", F.col("hit.rule").alias("rule"),
                    F.coalesce("hit.verdict", F.lit(otherwise)).alias("verdict")))


def _with_depth(rules: DataFrame) -> DataFrame:
    """Add how many other rules of the same domain each rule lies within."""
    starts = F.transform(F.sequence(F.lit(0), F.char_length("prefix")), lambda n: F.substring("prefix", F.lit(1), n))
    outer = rules.select("domain", F.col("prefix").alias("start"))
    inner = rules.select("domain", "prefix", "verdict", F.explode(starts).alias("start"))
    return inner.join(outer, ["domain", "start"]).groupBy("domain", "prefix", "verdict").agg((F.count(F.lit(1)) - 1).cast("int").alias("depth"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be crawled, by the example rules."""
    rules = spark.createDataFrame(EXAMPLE_RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url"), rules).drop("url")
