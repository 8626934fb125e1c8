"""Hard negatives against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import hard_negatives as hn


def _expected(rows, is_anchor, positives=5, negatives=5):
    """Every row scored with every anchor, in whole numbers."""
    whole = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows}
    out = set()
    for a, (label, vector) in whole.items():
        if not is_anchor(a):
            continue
        scores = [(-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != a]
        best = sorted((s, i) for s, i, other in scores if other == label)[:positives]
        for s, p in best:
            fits = sorted((t, i) for t, i, other in scores if other != label and 80 * -s <= 100 * -t <= 100 * -s)[:negatives]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("spread", [0.15, 1.0])
def test_equals_a_full_comparison(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "TREE_ANCHORS", 12)
    monkeypatch.setattr(hn, "SHARD_VECTORS", 90)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(4, 8))
    rows = [(i, int(rng.integers(4)) if i % 5 else i % 4, (centres[i % 4] + spread * rng.normal(size=8)).tolist()) for i in range(240)]
    # Many equal vectors, some of them anchors.
    rows[40:90] = [(i, i % 2, rows[40][2]) for i in range(40, 90)]
    odd = [(1000, None, [1.0] * 8), (1010, 1, None), (1020, 1, []), (1030, 1, [None] + [1.0] * 7), (1040, 1, [float("inf")] * 8)]
    schema = "vec_id bigint, label int, embedding array<float>"
    table = spark.createDataFrame(rows + odd + [(None, 1, [1.0] * 8)] + rows[3:5], schema).withColumn("score", F.lit("extra"))
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == _expected(rows, lambda i: i % 10 == 0)
    assert len(found) == len({tuple(r) for r in found})


def test_nothing_to_compare(spark):
    empty = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert hn.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0, 2.0]), (1, 2, [1.0])], empty.schema)
    assert hn.hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0


def test_few_vectors_are_scored_when_anchors_lie_close():
    rng = np.random.default_rng(3)
    centres = 1000 * rng.normal(size=(20, 16))
    vectors = np.floor(centres[np.arange(4000) % 20] + rng.normal(size=(4000, 16)) * 5)
    import pandas as pd
    anchors = pd.DataFrame({"vec_id": range(200), "label": 0, "vector": list(vectors[:200])})
    tree = hn.spanning_tree(anchors).sort_values("place", ignore_index=True)
    best = np.array([vectors[i] @ vectors[i] for i in tree["vec_id"]])
    scored = sum(len(rows) for _, rows, _ in hn.walk(tree, vectors, lambda n, r: r.middle + r.spread >= 0.9 * best[n]))
    assert scored < 0.35 * 200 * 4000
