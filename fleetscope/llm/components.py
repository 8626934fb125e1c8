"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``doc_id, component`` for every end of the links ``a, b``; the component is its smallest member.

    Each round links every document to the smallest one near it (a large-star and a small-star
    step), until each has one label only; that takes about as many rounds as the logarithm of
    the longest chain. Rounds are stored, so a lost executor repeats one at most.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Labels: the lower end of every link, for both of its ends. In a finished graph they agree.
        labels = edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(
            edges.select(F.col("b").alias("doc_id"), F.col("b").alias("component")))
        lowest = labels.groupBy("doc_id").agg(F.min("component").alias("component"), F.max("component").alias("highest"))
        if not lowest.agg(F.bool_or(F.col("component") < F.col("highest"))).first()[0]:
            return lowest.drop("highest")
        # Large star: neighbours above a document go to the smallest document near it.
        near = lowest.select(F.col("doc_id").alias("b"), F.col("component").alias("low"))
        large = edges.join(near, "b").select("a", F.col("low").alias("b"))
        # Small star: the documents below it, and itself, go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a <> b").distinct())
