"""Nearest vectors by inner product, with vantage-point trees.

The vectors are dealt to shards, and each shard builds a tree. A node holds a vantage point and
two halves: the vectors near it and those far from it. By the triangle inequality, a half whose
vectors must all be farther away than the worst neighbour found so far can be skipped. The
inequality needs distances: one more dimension, which lifts every vector of a shard to the same
length, makes the largest inner product the smallest distance.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_VECTORS, BLOCK_QUERIES, LEAF = 50_000, 5_000, 512
RESULT = "query_id bigint, vec_id bigint, score double"


class Node(NamedTuple):
    """Members of a leaf, or a vantage point with its near and far half and the distances that bound them."""

    members: np.ndarray | None
    vantage: int = 0
    near: Node | None = None
    far: Node | None = None
    reach: float = 0.0
    beyond: float = 0.0


class Tree:
    """A vantage-point tree over vectors with ids, both in order of the ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(1)
        self.top = squares.max()
        self.lift = np.sqrt(self.top - squares)
        self.root = self._build(np.arange(len(ids)))

    def _build(self, members: np.ndarray) -> Node:
        if len(members) <= LEAF:
            return Node(members)
        vantage = members[len(members) // 2]
        away = np.sqrt(np.maximum(2 * (self.top - self.vectors[members] @ self.vectors[vantage] - self.lift[members] * self.lift[vantage]), 0))
        order, half = np.argsort(away, kind="stable"), len(members) // 2
        near, far = np.sort(members[order[:half]]), np.sort(members[order[half:]])
        return Node(None, vantage, self._build(near), self._build(far), away[order[half - 1]], away[order[half]])


class Search:
    """The best ``k`` vectors for a block of queries, found together in one walk through the tree."""

    def __init__(self, tree: Tree, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> None:
        self.tree, self.ids, self.queries, self.k, self.factor = tree, ids, queries, k, factor
        self.squares = (queries**2).sum(1)
        self.least = np.full(len(ids), -np.inf)
        # Rounding may move a product or distance by about this much.
        self.slack = 1e-9 * (1 + math.sqrt(tree.top) * math.sqrt(self.squares.max()))
        self.rows, self.found, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self._visit(tree.root, np.arange(len(ids)))

    def _away(self, products: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[rows] + self.tree.top - 2 * products, 0))

    def _visit(self, node: Node, rows: np.ndarray) -> None:
        if not len(rows):
            return
        if node.members is not None:
            self._compare(node.members, rows)
            return
        away = self._away(self.queries[rows] @ self.tree.vectors[node.vantage], rows)
        inside = away <= (node.reach + node.beyond) / 2
        self._visit(node.near, rows[inside])
        self._visit(node.far, rows[~inside])
        # A factor below one shrinks the circle around the query that is still searched.
        circle = self.factor * self._away(self.least[rows], rows) + math.sqrt(self.slack)
        self._visit(node.far, rows[inside & (node.beyond - away <= circle)])
        self._visit(node.near, rows[~inside & (away - node.reach <= circle)])

    def _compare(self, members: np.ndarray, rows: np.ndarray) -> None:
        close = self.queries[rows] @ self.tree.vectors[members].T >= self.least[rows, None] - self.slack
        close &= self.tree.ids[members] != self.ids[rows, None]
        r, m = np.nonzero(close)
        r, m = rows[r], members[m]
        # Summed in order of dimension, so that equal vectors get equal scores.
        scores = np.zeros(len(r))
        for d in range(self.queries.shape[1]):
            scores += self.queries[r, d] * self.tree.vectors[m, d]
        old = np.isin(self.rows, r)
        r, m, scores = (np.concatenate(x) for x in ((self.rows[old], r), (self.found[old], m), (self.scores[old], scores)))
        order = np.lexsort((self.tree.ids[m], -scores, r))
        r, m, scores = r[order], m[order], scores[order]
        turn = np.arange(len(r)) - np.searchsorted(r, r)
        self.least[r[turn == self.k - 1]] = scores[turn == self.k - 1]
        kept = turn < self.k
        self.rows, self.found, self.scores = (np.concatenate(x) for x in (
            (self.rows[~old], r[kept]), (self.found[~old], m[kept]), (self.scores[~old], scores[kept])))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` vectors with the largest inner product.

    Both tables have ``vec_id`` and ``embedding``. A query doesn't find vectors with its own id;
    equal scores go by the smaller vec_id. ``factor`` one gives exact results; below one, more of
    each tree is skipped and some neighbours may be missed. Vectors that are null, zero, or hold
    a null or non-finite component take no part, and neither do those without an id. Only vectors
    with as many dimensions as the query are compared. Repeated ids are searched as one row each,
    so equal rows appear once per row.
    """
    usable = [_usable(df) for df in (vectors, queries)]
    size = usable[0].groupBy("dimensions").count().agg(F.max("count")).first()[0] or 0
    asked = usable[1].groupBy("dimensions").count().agg(F.max("count")).first()[0] or 0
    shards, blocks = max(1, math.ceil(size / SHARD_VECTORS)), max(1, math.ceil(asked / BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    index = usable[0].withColumn("shard", own(shards)).withColumn("block", every(blocks))
    searched = usable[1].withColumn("block", own(blocks)).withColumn("shard", every(shards))
    keys = ["dimensions", "shard", "block"]

    def search(members: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if members.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        members = members.sort_values("vec_id", kind="stable")
        tree = Tree(members["vec_id"].to_numpy(), np.stack(members["embedding"].to_numpy()).astype(float))
        ids = rows["vec_id"].to_numpy()
        done = Search(tree, ids, np.stack(rows["embedding"].to_numpy()).astype(float), k, factor)
        return pd.DataFrame({"query_id": ids[done.rows], "vec_id": tree.ids[done.found], "score": done.scores})

    found = index.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInPandas(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(df: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("dimensions")))


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
