"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from fleetscope.llm import text_search as ts

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or ""))


def _expected(docs, items, k):
    counts = {n: (doc_id, _terms(text)) for n, (doc_id, text) in enumerate(docs) if doc_id is not None and _terms(text)}
    total, held = sum(sum(c.values()) for _, c in counts.values()), Counter(t for _, c in counts.values() for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in counts.values():
            m = 75 + 25 * sum(terms.values()) * len(counts) // total
            score = sum(times * math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * m))
                        for t, times in _terms(text).items() if t in terms)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ts, "BLOCK_DOCS", 16)
    monkeypatch.setattr(ts, "TASK_TERMS", 50)
    monkeypatch.setattr(ts, "PASS_LETTERS", 300)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(150)] + ["Été", "ÉTÉ", "x y", "İ"]
    text = lambda n: " ".join(words[int(len(words) * rng.random() ** 2)] + rng.choice([",", "", "-", "\t"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 5, 30, 60, 400]))) for i in range(200)]
    docs += [(300 + i, docs[7][1].upper()) for i in range(40)] + [(500, None), (501, ""), (502, "?!"), (None, text(9)), (503, "w1 " * 30000)]
    docs += [docs[3], docs[4]]
    items = [(i, text(rng.choice([1, 8, 40]))) for i in range(30)] + [(40, docs[7][1]), (41, "unheard"), (42, ""), (43, None)]
    table = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id bigint, text string, item_id string").repartition(3)
    found = ts.search(table, ts.index_documents(table), spark.createDataFrame(items + items[:2] + [(None, "w1")], "item_id bigint, text string"), k=7)
    assert sorted(tuple(r) for r in found.collect()) == sorted(_expected(docs, items, 7))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ts.search(docs, ts.index_documents(docs), items).count() == 0
    one = spark.createDataFrame([(1, "a")], docs.schema)
    assert ts.search(one, ts.index_documents(one), items.where("false")).count() == 0
    assert [tuple(r) for r in ts.search(one, ts.index_documents(one), items).collect()] == [(1, 1, 1, 287 * (10**9 // (1000 + 1200)))]
