"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from fleetscope.llm.components import components


def _expected(links):
    parent = {x: x for link in links if link[0] != link[1] for x in link}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_chains_stars_and_random_links(spark):
    draw = random.Random(5)
    order = draw.sample(range(1000, 1060), 60)
    links = [*zip(order, order[1:]),                              # a chain in no order
             *[(500, x) for x in range(400, 460)],                # a star around its largest member
             *[(draw.randrange(200), draw.randrange(200)) for _ in range(90)],
             (7000, 7001), (7001, 7000), (7000, 7000), (-5, 9000)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(found) == len({r.doc_id for r in found})
    assert {r.doc_id: r.component for r in found} == _expected(links)


def test_no_links_give_no_components(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
    assert components(spark.createDataFrame([(3, 3)], "a bigint, b bigint")).count() == 0
