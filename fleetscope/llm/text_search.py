"""Ranked text search with bit-sliced signatures.

Indexing turns each document into a signature: a row of bits, of which each term sets a few. Signatures
of many documents are stored together, bit by bit, so that one slice tells which documents may hold a
term. Bits also tell roughly how often. Summing the weights over the slices of a query's terms gives a score that
no document of the block exceeds. Only documents whose bound reaches the last place of the ranking so
far are read and scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.storage import stored
from fleetscope.llm.words import mixed, word_hashes

# Bits per entry of a signature and bits that an entry sets; about one in ninety absent terms seems present.
BITS_PER_ENTRY, PROBES = 12, 3
# Bits and documents that one block of slices holds at most, terms whose documents a task counts before passing them on.
BLOCK_BITS, BLOCK_DOCS, TASK_TERMS = 1 << 23, 2048, 300_000
# Letters of query text that one pass over the index searches for.
PASS_LETTERS = 1_000_000
INDEX = "ids array<bigint>, words array<bigint>, width bigint, slices binary, terms array<binary>, documents array<bigint>"
# Bytes of a text that separate terms become blanks: all of ASCII but letters and digits. A-Z become a-z.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> Counter[bytes]:
    """Each term of a text with its number of occurrences."""
    return Counter(text.encode("utf-8", "replace").translate(PLAIN).split()) if text else Counter()


def places(hashes: np.ndarray, level: int | np.ndarray, width: int) -> np.ndarray:
    """The bits (one column per probe) that terms set which occur more than ``2^(level-1)`` times."""
    seeds = (np.arange(PROBES, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        level = np.asarray(level, np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed((hashes + level)[:, None] + seeds) & np.uint64(width - 1)).astype(np.int64)


def entries(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For terms with these counts, the places in ``counts`` and levels of their entries: one, and one more per doubling."""
    levels = np.ceil(np.log2(counts)).astype(int) + 1
    which = np.repeat(np.arange(len(counts)), levels)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)


class Blocks:
    """Documents waiting to be stored as bit slices, by the width of their signatures."""

    def __init__(self) -> None:
        self.waiting: dict[int, list[tuple[int, int, np.ndarray]]] = {}

    def add(self, doc_id: int, hashes: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        """Add a document; gives a block once one is full."""
        which, levels = entries(counts)
        width = 1 << max(6, math.ceil(math.log2(max(1, BITS_PER_ENTRY * len(which)))))
        rows = self.waiting.setdefault(width, [])
        rows.append((doc_id, int(counts.sum()), np.unique(places(hashes[which], levels, width))))
        if len(rows) >= BLOCK_DOCS or len(rows) * width >= BLOCK_BITS:
            yield self._block(width)

    def rest(self) -> Iterator[tuple]:
        """The blocks that aren't full."""
        for width in list(self.waiting):
            yield self._block(width)

    def _block(self, width: int) -> tuple:
        rows = self.waiting.pop(width)
        bits = np.zeros((width, len(rows)), bool)
        for n, (_, _, at) in enumerate(rows):
            bits[at, n] = True
        return [r[0] for r in rows], [r[1] for r in rows], width, np.packbits(bits, axis=1).tobytes(), None, None


class Vocabulary:
    """Terms met by a task: a number and hash for each, and how many documents hold it."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.hashes, self.documents = np.zeros(1024, np.uint64), np.zeros(1024, np.int64)

    def hashes_of(self, terms: Counter[bytes]) -> np.ndarray:
        """The terms' hashes; counts a document that holds them."""
        new = [t for t in terms if t not in self.numbers]
        start, size = len(self.numbers), len(self.numbers) + len(new)
        if size > len(self.hashes):
            self.hashes, self.documents = (np.concatenate([a[:start], np.zeros(2 * size - start, a.dtype)]) for a in (self.hashes, self.documents))
        if new:
            self.numbers.update(zip(new, range(start, size)))
            self.hashes[start:size] = word_hashes(new)
        own = np.fromiter((self.numbers[t] for t in terms), np.int64, len(terms))
        self.documents[own] += 1
        return self.hashes[own]

    def counts(self) -> tuple:
        """A row of the index."""
        return None, None, None, None, list(self.numbers), self.documents[:len(self.numbers)].tolist()


def index_documents(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (``doc_id``, ``text``).

    Rows of two kinds: blocks of documents (``ids``, their numbers of ``words``, the ``width`` of a signature and
    its ``slices``), and ``terms`` with the number of ``documents`` of one task that hold them. Rows without
    an id or term aren't indexed.
    """
    columns = [c.split()[0] for c in INDEX.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks, vocabulary = Blocks(), Vocabulary()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = terms_of(text)
                if not found:
                    continue
                counts = np.fromiter(found.values(), np.int64, len(found))
                for block in blocks.add(doc_id, vocabulary.hashes_of(found), counts):
                    yield pd.DataFrame([block], columns=columns)
                if len(vocabulary.numbers) >= TASK_TERMS:
                    yield pd.DataFrame([vocabulary.counts()], columns=columns)
                    vocabulary = Vocabulary()
        for row in (*blocks.rest(), vocabulary.counts()):
            yield pd.DataFrame([row], columns=columns)

    return stored(docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text").mapInPandas(run, INDEX))


def weighted_terms(items: DataFrame, index: DataFrame, documents: int) -> DataFrame:
    """``item_id, term, times, weight`` of the items' terms that documents hold; rare terms weigh more."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, term, times) for i, text in zip(batch["item_id"], batch["text"]) for term, times in terms_of(text).items()]
            yield pd.DataFrame(rows, columns=["item_id", "term", "times"])

    asked = (items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(F.min("text").alias("text"))
             .mapInPandas(run, "item_id bigint, term binary, times bigint"))
    held = (index.where("terms is not null").select(F.explode(F.arrays_zip("terms", "documents")).alias("t"))
            .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.documents").alias("held")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("held") + 1)))
    return asked.join(held, "term").select("item_id", "term", "times", weight.alias("weight"))


def share(times: np.ndarray | int, length: np.ndarray | int) -> np.ndarray | int:
    """How much of a term's weight counts, in millionths: more for more occurrences, less in long documents."""
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def relative_length(words: int, documents: int, total: int) -> int:
    """A document's length as a percentage of the mean, drawn towards 100."""
    return 75 + 25 * words * documents // total


class Queries:
    """A block of items, their terms one after another."""

    def __init__(self, rows: list[tuple[int, bytes, int, int]], documents: int, total: int) -> None:
        rows = sorted((r[0], bytes(r[1]), r[2], r[3]) for r in rows)
        self.documents, self.total = documents, total
        self.ids = sorted({r[0] for r in rows})
        number = {item_id: n for n, item_id in enumerate(self.ids)}
        self.item = np.array([number[r[0]] for r in rows])
        self.terms = [r[1] for r in rows]
        self.weight = np.array([r[2] * r[3] for r in rows])
        self.hashes = word_hashes(self.terms)
        self.first = np.searchsorted(self.item, np.arange(len(self.ids) + 1))

    def bounds(self, block: pd.Series, step: int = 1024) -> np.ndarray:
        """For each item (row) and document of an index block (column) a score that the document can't exceed."""
        size, width = len(block["ids"]), int(block["width"])
        slices = np.frombuffer(block["slices"], np.uint8).reshape(width, -1)
        length = np.array([relative_length(int(w), self.documents, self.total) for w in block["words"]])
        most = np.zeros((len(self.ids), size), np.int64)
        for start in range(0, len(self.item), step):
            here = np.arange(start, min(start + step, len(self.item)))
            parts = np.zeros((len(here), size), np.int64)
            held, level = np.full((len(here), slices.shape[1]), 255, np.uint8), 0
            while len(here):
                held &= np.bitwise_and.reduce(slices[places(self.hashes[here], level, width)], axis=1)
                some = held.any(axis=1)
                here, held = here[some], held[some]
                bits = np.unpackbits(held, axis=1, count=size).astype(bool)
                parts[here - start] = np.where(bits, share(1 << level, length), parts[here - start])
                level += 1
            own = self.item[start:start + step]
            cuts = np.flatnonzero(np.diff(own, prepend=-1))
            most[own[cuts]] += np.add.reduceat(parts * self.weight[start:start + step, None], cuts, axis=0)
        return most

    def scores(self, text: str, items: list[int]) -> list[int]:
        """The exact scores of a document."""
        found = terms_of(text)
        length = relative_length(sum(found.values()), self.documents, self.total)
        return [sum(int(self.weight[t]) * share(found[self.terms[t]], length) for t in range(self.first[i], self.first[i + 1]) if self.terms[t] in found)
                for i in items]


def _highest_bounds(index: DataFrame, shared, k: int) -> DataFrame:
    """``item, doc_id`` of the ``k`` highest bounds of each task and item."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = Queries(*shared.value)
        best, ids = np.zeros((len(queries.ids), 0), np.int64), np.zeros((len(queries.ids), 0), np.int64)
        for batch in batches:
            for _, block in batch.iterrows():
                best = np.hstack([best, queries.bounds(block)])
                ids = np.hstack([ids, np.broadcast_to(block["ids"], (len(ids), len(block["ids"])))])
                if best.shape[1] > k:
                    top = np.argpartition(-best, k - 1, axis=1)[:, :k]
                    best, ids = np.take_along_axis(best, top, 1), np.take_along_axis(ids, top, 1)
        item, at = np.nonzero(best)
        yield pd.DataFrame({"item": item, "doc_id": ids[item, at], "bound": best[item, at]})

    every = index.mapInPandas(run, "item int, doc_id bigint, bound bigint")
    turn = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id"))
    return every.withColumn("turn", turn).where(F.col("turn") <= k).select("item", "doc_id")


def _reaching(index: DataFrame, shared, least: dict[int, int]) -> DataFrame:
    """``item, doc_id`` of all documents whose bound reaches the item's least score, one by default."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = Queries(*shared.value)
        needed = np.array([least.get(n, 1) for n in range(len(queries.ids))])
        for batch in batches:
            for _, block in batch.iterrows():
                item, at = np.nonzero(queries.bounds(block) >= needed[:, None])
                yield pd.DataFrame({"item": item, "doc_id": np.asarray(block["ids"])[at]})

    return index.mapInPandas(run, "item int, doc_id bigint")


def _scored(docs: DataFrame, pairs: DataFrame, shared, k: int) -> DataFrame:
    """``item, item_id, rank, doc_id, score`` of the ``k`` best of the paired documents."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = Queries(*shared.value)
        for batch in batches:
            rows = [(i, queries.ids[i], doc_id, score) for doc_id, text, items in zip(batch["doc_id"], batch["text"], batch["items"])
                    for i, score in zip(items, queries.scores(text, items)) if score > 0]
            yield pd.DataFrame(rows, columns=["item", "item_id", "doc_id", "score"])

    # One list per document, at most as long as the block of items.
    wanted = stored(pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items")))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(wanted, "doc_id")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return texts.mapInPandas(run, "item int, item_id bigint, doc_id bigint, score bigint").withColumn("rank", rank).where(F.col("rank") <= k)


def search(docs: DataFrame, index: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item the ``k`` documents that score highest with its terms.

    ``docs`` is the table that ``index_documents`` has indexed. Terms are runs of letters and digits, with A-Z in
    lower case. A document scores for each term that it shares with the item, more for rare terms and more
    if it holds them often for its length. Equal scores go by the smaller doc_id; only scores above zero count.

    Null and empty texts hold no terms, and rows without an id take no part. Each of several equal
    documents has its own place. Of items that share an id, the first text in order counts. Empty tables give no rows.
    """
    spark = docs.sparkSession
    blocks = index.where("ids is not null")
    sizes = blocks.select(F.size("ids").alias("n"), F.aggregate("words", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("words"))
    documents, total = sizes.agg(F.sum("n"), F.sum("words")).first()
    asked = stored(weighted_terms(items, index, documents or 0))
    letters = asked.agg(F.sum(F.octet_length("term") + 1)).first()[0] or 0
    passes = max(1, math.ceil(letters / PASS_LETTERS))
    result = None
    for n in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).select("item_id", "term", "times", "weight").collect()
        shared = spark.sparkContext.broadcast(([tuple(r) for r in rows], documents or 0, total or 1))
        likely = _scored(docs, _highest_bounds(blocks, shared, k), shared, k)
        least = {r["item"]: r["score"] for r in likely.where(F.col("rank") == k).collect()}
        found = _scored(docs, _reaching(blocks, shared, least), shared, k).select("item_id", "rank", "doc_id", "score")
        result = found if result is None else result.unionByName(found)
    return result


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item by shared terms."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return search(docs, index_documents(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
