"""Near-duplicate documents by MinHash with tensored banding.

A document's set is its distinct runs of a few words (shingles). Two documents are linked if the
sets' Jaccard similarity reaches a threshold; groups are what links connect.

Usual banding needs fresh minhashes for every table. Here a few small collections of minhashes
serve all tables: a table's key combines one entry of a left with one of a right collection, so
``2 * SIDE`` entries give ``SIDE * SIDE`` tables. Documents that share a key are compared by a
short sketch, which gives loose clusters. Within a cluster, the full sets settle every link.

Copies with equal sets count as one document from the start. A bucket or cluster that is too
large for one task is cut into blocks, and every pair of blocks is compared by a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.components import components
from fleetscope.llm.storage import stored
from fleetscope.llm.words import mixed, word_hashes, words_of

# Entries per collection, and minhashes per entry.
SIDE, DEPTH = 3, 2
# Chance that a pair exactly at the threshold shares no table.
MISSED = 1e-6
# Sketch: two bits of each minhash. A pair passes if it is not this many deviations below the threshold.
SLACK = 5.0
BUCKET_ROWS, CLUSTER_SHINGLES = 20_000, 4_000_000
# Keys from here on come from texts, not from a doc_id.
BY_TEXT = 1 << 62


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run; none without words."""
    hashes = word_hashes(words_of(text))
    n = min(width, len(hashes))
    if not n:
        return np.empty(0, np.uint64)
    runs = np.zeros(len(hashes) - n + 1, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(n):
            runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - n + 1 + i])
        return np.unique(runs + np.uint64(n))


def table_groups(threshold: float) -> int:
    """How many pairs of collections it takes to miss a pair at the threshold with a chance of `MISSED` at most."""
    entry = 1 - (1 - threshold**DEPTH) ** SIDE
    return math.ceil(math.log(MISSED) / math.log(1 - entry**2))


class Signer:
    """Computes table keys and sketches of shingle sets."""

    def __init__(self, threshold: float) -> None:
        self.groups = table_groups(threshold)
        self.hashes = self.groups * 2 * SIDE * DEPTH
        self.seeds = mixed(np.arange(1, self.hashes + 1, dtype=np.uint64))

    def sign(self, values: np.ndarray) -> tuple[np.ndarray, bytes]:
        """One key per table, and two bits of each minhash."""
        least = np.full(self.hashes, np.iinfo(np.uint64).max)
        for start in range(0, len(values), 4096):
            with np.errstate(over="ignore"):
                hashed = (values[start:start + 4096] ^ self.seeds[:, None]) * np.uint64(0xD6E8FEB86659FD93)
            np.minimum(least, hashed.min(1), out=least)
        least = mixed(least)
        entries = least.reshape(self.groups, 2, SIDE, DEPTH)
        with np.errstate(over="ignore"):
            joined = mixed(entries[..., 0] + mixed(entries[..., 1]))
            keys = joined[:, 0, :, None] + mixed(joined[:, 1, None, :])
            keys = mixed(keys.ravel() + np.arange(keys.size, dtype=np.uint64))
        return keys.view(np.int64), np.packbits((least[:, None] >> np.array([0, 1], np.uint64) & np.uint64(1)).astype(np.uint8)).tobytes()

    def needed(self, threshold: float) -> int:
        """Equal minhashes, as far as two bits show, that a linked pair has almost surely."""
        chance = threshold + (1 - threshold) / 4
        return math.floor(self.hashes * chance - SLACK * math.sqrt(self.hashes * chance * (1 - chance)))


def signatures(docs: DataFrame, text: str, width: int, threshold: float) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, keys, sketch`` per row; set_a and set_b identify the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(threshold)
        for batch in batches:
            ids, out = batch.column(0).to_pylist(), []
            for doc_id, value in zip(ids, batch.column(1)):
                found = shingles(value.as_py(), width)
                with np.errstate(over="ignore"):
                    a, b = (int(x.view(np.int64)) for x in (mixed(found).sum(), mixed(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()))
                keys, sketch = signer.sign(found) if len(found) else (np.empty(0, np.int64), b"")
                out.append((doc_id, len(found), a, b, keys, sketch))
            names = ["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col(text)).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>, sketch binary")


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, for batches in which equal keys follow each other."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        codes = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(0)) + 1
        if last is not None and (codes[:, 0] != last).any():
            yield pa.concat_tables(held)
            held = []
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for start, end in zip(bounds[:-1], bounds[1:]):
            if start:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
        last = codes[:, -1]
    if held:
        yield pa.concat_tables(held)


def connect(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``similar`` connects: each member is compared only with those not reached yet."""
    links, rest = [], np.arange(count)
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            hit = similar(at, rest)
            links += [(at, i) for i in rest[hit]]
            front += rest[hit].tolist()
            rest = rest[~hit]
    return links


def in_blocks(df: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Rows of keys that need several ``blocks``, once per pair of blocks, sorted and numbered by ``part``."""
    cut = df.withColumn("_blocks", blocks.cast("int")).where("_blocks > 1")
    cut = cut.withColumn("_own", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    paired = cut.withColumn("_other", other).withColumn(
        "part", F.least("_own", "_other") * F.col("_blocks") + F.greatest("_own", "_other"))
    return paired.drop("_blocks", "_own", "_other").repartition(key, "part").sortWithinPartitions(key, "part")


def _links(df: DataFrame, keys: list[str], run: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: set[tuple[int, int]] = set()
        for table in runs(batches, keys):
            pairs.update(run(table))
            if len(pairs) > 100_000:
                yield _pairs(pairs)
                pairs = set()
        yield _pairs(pairs)

    return df.mapInArrow(link, "a bigint, b bigint")


def _pairs(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def loose_links(signed: DataFrame, threshold: float) -> DataFrame:
    """Links between documents that share a table key and whose sketches may reach the threshold."""
    signer = Signer(threshold)
    most = signer.hashes - signer.needed(threshold)
    ones = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).reshape(256, 4, 2).any(2).sum(1)

    def run(table: pa.Table) -> list[tuple[int, int]]:
        ids = table.column("doc_id").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        return [(ids[a], ids[b]) for a, b in connect(len(ids), lambda i, rest: ones[sketches[rest] ^ sketches[i]].sum(1) <= most)]

    rows = signed.select(F.explode("keys").alias("key"), "doc_id", "sketch")
    shared = rows.withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("rows > 1")
    small = shared.where(F.col("rows") <= BUCKET_ROWS).select("key", "doc_id", "sketch")
    large = in_blocks(shared, "key", F.ceil(F.col("rows") / BUCKET_ROWS)).select("key", "part", "doc_id", "sketch")
    return _links(small, ["key"], run).unionByName(_links(large, ["key", "part"], run)).distinct()


def confirmed_links(clusters: DataFrame, docs: DataFrame, text: str, width: int, threshold: float) -> DataFrame:
    """Links by full sets within each cluster (``doc_id, n_shingles, cluster``)."""
    part, whole = round(threshold * 100), 100

    def run(table: pa.Table) -> list[tuple[int, int]]:
        ids = table.column("doc_id").to_numpy()
        sets = [shingles(x.as_py(), width) for x in table.column("text")]
        sizes = np.array([len(s) for s in sets])
        members = np.repeat(np.arange(len(ids)), sizes)
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(codes, kind="stable")
        holders, starts = members[order], np.searchsorted(codes[order], np.arange(len(values) + 1))
        own = np.split(codes, np.cumsum(sizes)[:-1])

        def similar(i: int, rest: np.ndarray) -> np.ndarray:
            shared = np.zeros(len(ids), np.int64)
            if len(rest) < 8:
                mark = np.zeros(len(values), bool)
                mark[own[i]] = True
                shared[rest] = [mark[own[j]].sum() for j in rest]
            else:
                shared = np.bincount(np.concatenate([holders[starts[c]:starts[c + 1]] for c in own[i]]), minlength=len(ids))
            both = shared[rest]
            return whole * both >= part * (sizes[i] + sizes[rest] - both)

        return [(ids[a], ids[b]) for a, b in connect(len(ids), similar)]

    sized = clusters.withColumn("blocks", F.ceil(F.sum("n_shingles").over(Window.partitionBy("cluster")) / CLUSTER_SHINGLES))
    texts = stored(docs.select("doc_id", F.col(text).alias("text")).join(sized, "doc_id"))
    small = texts.where("blocks = 1").repartition("cluster").sortWithinPartitions("cluster").select("cluster", "doc_id", "text")
    large = in_blocks(texts, "cluster", F.col("blocks")).select("cluster", "part", "doc_id", "text")
    return _links(small, ["cluster"], run).unionByName(_links(large, ["cluster", "part"], run))


def near_duplicates(docs: DataFrame, text: str = "text", width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, the document's own included, and
    ``kept`` says that it is its own. Words are runs of anything but ASCII white space, A-Z in lower
    case. A text with fewer words than ``width`` counts as one shingle; null and empty texts have
    none and are linked with nothing. Rows without a doc_id are linked with nothing and have no
    component. Rows with one doc_id belong together. Extra columns are ignored.
    """
    signed = stored(signatures(docs, text, width, threshold))
    identity = ["n_shingles", "set_a", "set_b"]
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    # Copies with equal sets are compared once, as the one with the smallest doc_id.
    first = filled.groupBy(*identity).agg(F.min_by(F.struct("keys", "sketch"), "doc_id").alias("s"), F.min("doc_id").alias("doc_id"))
    firsts = stored(first.select("doc_id", *identity, "s.keys", "s.sketch"))
    loose = components(stored(loose_links(firsts, threshold)))
    clusters = firsts.select("doc_id", "n_shingles").join(loose.withColumnRenamed("component", "cluster"), "doc_id")
    found = components(stored(confirmed_links(clusters, docs, text, width, threshold)))
    groups = (firsts.join(found, "doc_id", "left")
              .select(*identity, F.coalesce("component", "doc_id").alias("component")))
    return (signed.join(groups, identity, "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, text: str = "text", width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Rows without a doc_id, or with one that other rows have too, are known by their text instead and
    come after all others, so a table loaded twice leaves each document once. Rows without words are
    linked with nothing and all stay.
    """
    shared = stored(docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id", F.lit(True).alias("_shared")))
    by_text = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(BY_TEXT)
    own = F.col("doc_id").isNotNull() & F.col("_shared").isNull()
    keyed = docs.join(shared, "doc_id", "left").withColumn(
        "_key", F.when(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.when(own, F.col("doc_id").cast("bigint")).otherwise(by_text)))
    judged = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), text), text, width, threshold)
    gone = stored(judged.where(~F.col("kept")).select(F.col("doc_id").alias("_key")).distinct())
    rest = keyed.join(gone, "_key", "left_anti").select(*docs.columns, "_key")
    copies = rest.where(F.col("_key") >= BY_TEXT).dropDuplicates(["_key"])
    return rest.where(F.col("_key").isNull() | (F.col("_key") < BY_TEXT)).unionByName(copies).drop("_key")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, 85 % in common."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, width=3, threshold=0.85)
