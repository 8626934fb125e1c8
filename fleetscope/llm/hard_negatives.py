"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Anchors are joined into spanning trees of short edges. If a vector's score with an anchor is known,
its score with the next anchor of the tree differs by at most the length of the edge between them
times the vector's own length. So only vectors whose range meets the wanted window are scored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.storage import stored

TREE_ANCHORS, SHARD_VECTORS = 4_000, 20_000
TREE = "dimensions int, tree int, vec_id bigint, label bigint, vector array<bigint>, place int, parent int, edge double"
PAIR = "anchor_id bigint, vec_id bigint, score bigint"
TRIPLE = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
# Rounding of lengths and distances stays below this share of them.
ROUNDING = 1e-9


def spanning_tree(anchors: pd.DataFrame) -> pd.DataFrame:
    """The anchors in the order in which the shortest edges reach them, with each one's parent and edge."""
    anchors = anchors.sort_values("vec_id", kind="stable").reset_index(drop=True)
    vectors = np.stack(anchors["vector"].to_numpy()).astype(float)
    near, parent = np.full(len(vectors), np.inf), np.full(len(vectors), -1)
    order, left, at = [], np.ones(len(vectors), bool), 0
    for _ in range(len(vectors)):
        order.append(at)
        left[at] = False
        away = np.sqrt(((vectors - vectors[at]) ** 2).sum(1))
        closer = left & (away < near)
        near[closer], parent[closer] = away[closer], at
        at = int(np.argmin(np.where(left, near, np.inf)))
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    edge = np.where(parent < 0, 0, near)
    return anchors.assign(place=place, parent=np.where(parent < 0, -1, place[parent]), edge=edge)


class Scores:
    """Ranges of the scores of all vectors of a shard with one anchor; the range of a scored vector is one point."""

    def __init__(self, middle: np.ndarray, spread: np.ndarray) -> None:
        self.middle, self.spread = middle, spread

    def moved(self, edge: float, lengths: np.ndarray) -> Scores:
        """The ranges at an anchor ``edge`` away."""
        return Scores(self.middle.copy(), self.spread + edge * lengths)


def walk(tree: pd.DataFrame, vectors: np.ndarray, wanted: Callable[[int, Scores], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``anchor, rows, scores``: exact scores of the rows that ``wanted`` picks for each anchor by their ranges.

    Children with small subtrees go first and the largest last, when its parent's ranges are no longer
    needed. So at most a logarithm of the tree's size of them is held at once.
    """
    parent, edge = tree["parent"].to_numpy(), tree["edge"].to_numpy()
    anchors = np.stack(tree["vector"].to_numpy()).astype(float)
    lengths = np.sqrt((vectors**2).sum(1)) * (1 + ROUNDING)
    below, children = np.ones(len(tree), int), [[] for _ in range(len(tree))]
    for n in range(len(tree) - 1, 0, -1):
        below[parent[n]] += below[n]
        children[parent[n]].append(n)
    # Doubles hold whole numbers below 2^53 exactly; larger scores are summed as 64-bit integers.
    largest = np.abs(vectors).max(initial=0) * np.abs(anchors).max(initial=0) * anchors.shape[1]
    kind = float if largest < 2**53 else np.int64
    exact, exact_anchors = vectors.astype(kind, copy=False), anchors.astype(kind, copy=False)
    start = Scores(np.zeros(len(vectors)), lengths * math.sqrt((anchors[0] ** 2).sum()) * (1 + ROUNDING))
    waiting = [(0, start)]
    while waiting:
        n, above = waiting.pop()
        here = above.moved(edge[n] * (1 + ROUNDING), lengths)
        rows = np.flatnonzero(wanted(n, here))
        scores = (exact[rows] @ exact_anchors[n]).astype(np.int64)
        here.middle[rows], here.spread[rows] = scores, np.abs(scores) * 2.0**-50
        yield n, rows, scores
        # The last one in is the next one out.
        waiting += [(child, here) for child in sorted(children[n], key=lambda c: -below[c])]


def first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, equal ones by id."""
    return np.lexsort((ids, -scores))[:count]


def _positives(tree: pd.DataFrame, members: pd.DataFrame, count: int) -> pd.DataFrame:
    vectors, labels, ids = _columns(members)
    own, names = tree["label"].to_numpy(), tree["vec_id"].to_numpy()

    def wanted(n: int, ranges: Scores) -> np.ndarray:
        alike = (labels == own[n]) & (ids != names[n])
        lows = (ranges.middle - ranges.spread)[alike]
        least = np.partition(lows, len(lows) - count)[len(lows) - count] if len(lows) > count else -np.inf
        return alike & (ranges.middle + ranges.spread >= least)

    out = []
    for n, rows, scores in walk(tree, vectors, wanted):
        best = first(ids[rows], scores, count)
        out += [(names[n], ids[r], s) for r, s in zip(rows[best], scores[best])]
    return pd.DataFrame(out, columns=["anchor_id", "vec_id", "score"])


def _negatives(tree: pd.DataFrame, members: pd.DataFrame, count: int, low: int, high: int) -> pd.DataFrame:
    vectors, labels, ids = _columns(members)
    own, names, asked = tree["label"].to_numpy(), tree["vec_id"].to_numpy(), tree["positives"].to_numpy()

    def window(score: int) -> tuple[int, int]:
        """Lowest and highest whole score that a negative may have."""
        return -(-low * int(score) // 100), high * int(score) // 100

    def wanted(n: int, ranges: Scores) -> np.ndarray:
        windows = [window(p["score"]) for p in asked[n]]
        bottom, top = min((w[0] for w in windows), default=1), max((w[1] for w in windows), default=0)
        return (labels != own[n]) & (bottom <= top) & (ranges.middle + ranges.spread >= bottom) & (ranges.middle - ranges.spread <= top)

    out = []
    for n, rows, scores in walk(tree, vectors, wanted):
        for positive in asked[n]:
            bottom, top = window(positive["score"])
            fits = (scores >= bottom) & (scores <= top)
            places, kept = rows[fits], scores[fits]
            best = first(ids[places], kept, count)
            out += [(names[n], positive["vec_id"], positive["score"], ids[r], s) for r, s in zip(places[best], kept[best])]
    return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _columns(members: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.stack(members["vector"].to_numpy()).astype(float), members["label"].to_numpy(), members["vec_id"].to_numpy()


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector, dimensions`` with every component times ``scale`` rounded down; unusable rows are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = usable.select(F.col("vec_id").cast("bigint"), F.struct(F.col("label").cast("bigint").alias("label"), vector.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("dimensions"))


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for training with triplets.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` picks the anchors by ``vec_id`` or
    ``label``. Components are multiplied by ``scale`` and rounded down, so that scores (inner products) are whole
    numbers and the same on every machine. An anchor's positives are the highest-scoring other rows of its
    label. For each one, the negatives are the highest-scoring rows of other labels with ``low`` to ``high``
    percent of its score. Equal scores go by the smaller vec_id.

    Rows without an id or label, and vectors that are null, empty or hold a null or non-finite component
    take no part. Of rows that share an id the smallest counts. Only vectors with as many dimensions as the
    anchor are compared. Scores must fit 64 bits. No anchors, positives or negatives give no rows.
    """
    rows = stored(whole_vectors(vectors, scale))
    sizes = rows.groupBy("dimensions").agg(F.count("*").alias("all"), F.count_if(anchor).alias("anchors"))
    most = sizes.agg(F.max("all"), F.max("anchors")).first()
    shards, trees = max(1, math.ceil((most[0] or 0) / SHARD_VECTORS)), max(1, math.ceil((most[1] or 0) / TREE_ANCHORS))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dimensions", "tree", "shard"]
    forest = stored(rows.where(anchor).select("dimensions", own(trees).alias("tree"), "vec_id", "label", "vector")
                    .groupBy("dimensions", "tree").applyInPandas(spanning_tree, TREE))
    members = rows.withColumn("shard", own(shards)).withColumn("tree", every(trees)).groupBy(*keys)

    def search(asked: DataFrame, find: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        def run(tree: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
            if tree.empty or group.empty:
                return pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])
            return find(tree.sort_values("place", ignore_index=True), group)
        return asked.withColumn("shard", every(shards)).groupBy(*keys).cogroup(members).applyInPandas(run, schema)

    near = search(forest, lambda tree, group: _positives(tree, group, positives), PAIR)
    turn = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    found = (near.withColumn("turn", turn).where(F.col("turn") <= positives).groupBy(F.col("anchor_id").alias("vec_id"))
             .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    # Anchors without positives stay, as others hang below them.
    asked = stored(forest.join(found, "vec_id", "left").withColumn("positives", F.coalesce("positives", F.array().cast("array<struct<vec_id:bigint,score:bigint>>"))))
    far = search(asked, lambda tree, group: _negatives(tree, group, negatives, low, high), TRIPLE)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (far.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
