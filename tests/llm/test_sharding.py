"""Balanced shards: even counts, gapless slots and links kept whole."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fleetscope.llm import sharding


def _check(found, docs, shards):
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, None if t is None else zlib.crc32(t.encode())) for i, t in docs)
    slots = defaultdict(list)
    for r in found:
        assert (r.law, r.grown_shard) == ("rows", None)
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_groups_stay_whole_and_shards_even(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CHUNK_ROWS", 100)
    # A third of all rows are copies of one text; others come in groups of two to forty.
    docs = [(i, "the same é") for i in range(400)]
    for n in range(60):
        docs += [(len(docs) + j, f"group {n}") for j in range(2 + n % 12 * (3 if n % 5 == 0 else 1))]
    docs += [(len(docs) + j, f"single {j}") for j in range(1200 - len(docs))] + [(5000, None), (5001, None), (5002, ""), (5003, ""), (None, "x"), (7, "y"), (7, "y")]
    table = spark.createDataFrame([(*d, 3) for d in docs], "doc_id bigint, text string, shard int").repartition(5)
    found = sharding.shard_documents(table, 8).collect()
    _check(found, docs, 8)
    where = defaultdict(Counter)
    for r in found:
        where[r.text_crc32][r.shard] += 1
    apart = sum(sum(c.values()) - max(c.values()) for crc, c in where.items() if crc not in (None, zlib.crc32("the same é".encode())))
    assert apart <= 10
    assert len(where[zlib.crc32("the same é".encode())]) <= 5


def test_chains_of_links_gather(spark):
    # Each row shares one key with the row before and one with the row after, in ten chains.
    rows = spark.range(400).select(F.col("id").alias("row"), F.expr("concat(id % 10, '-', (id div 10 + 1) div 2)").alias("a"),
                                   F.expr("concat(id % 10, '-', id div 10 div 2)").alias("b"))
    found = {r.row: r.shard for r in sharding.even_shards(rows, ["a", "b"], 4).collect()}
    assert sorted(Counter(found.values()).values()) == [100] * 4
    cut = sum(found[i] != found[i + 10] for i in range(390))
    assert cut < 0.3 * 390


def test_small_tables(spark):
    schema = "doc_id bigint, text string"
    assert sharding.shard_documents(spark.createDataFrame([], schema)).count() == 0
    docs = [(1, "a"), (2, "a"), (3, None)]
    _check(sharding.shard_documents(spark.createDataFrame(docs, schema)).collect(), docs, 16)
