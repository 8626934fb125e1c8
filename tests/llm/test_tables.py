"""Url rules and vector search against brute force."""

from __future__ import annotations

import random

import numpy as np

from fleetscope.llm import url_rules, vector_search


def test_urls_get_the_longest_rule_that_fits(spark):
    rng = random.Random(1)
    hosts, paths = ["org", "a.org", "b.a.org", "com", "xa.org"], ["/", "/e", "/en/", "/en/1", ""]
    rules = list({(h, p): url_rules.Rule(rng.choice(["allow", "block"]), h, p) for h in hosts[:4] for p in paths if rng.random() < 0.6}.values())
    urls = [None, "", "no scheme", "http://", "HTTP://A.ORG/en/1?x://y"] + [
        f"http://{rng.choice(['www.', ''])}{rng.choice(hosts)}{rng.choice(['/en/12', '/x', '/e#f', '', '?q'])}" for _ in range(150)]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    judged = url_rules.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"), urls_per_task=3)
    rows = judged.collect()
    assert len(rows) == len(urls)
    for r in rows:
        fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow"))


def test_nearest_vectors_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF", 8)
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 150)
    rng = np.random.default_rng(2)
    values = rng.normal(size=(300, 6)).round(1)
    values[50:120] = values[50]
    odd = [None, [], [0.0] * 6, [None] + [1.0] * 5, [float("nan")] * 6]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=7).collect()
    exact = values.astype(np.float32).astype(float)
    for query in range(0, 300, 20):
        scores = np.array([sum(a * b for a, b in zip(exact[query], v)) for v in exact])
        order = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:7]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == order
