"""Scoring texts with a hierarchical Pitman-Yor language model.

The model sees a text as words. What comes next depends on the two words before. Every such context
is a Chinese restaurant whose customers are the next words. Each table of a restaurant sends one
customer to the restaurant of the context without its first word, and so on up to the one without
any context: what follows a rare context is judged by what follows shorter ones. How the customers
sit isn't observed. Gibbs sampling draws the number of tables of each word in each context given
all others, again and again, and the predictive probabilities of the later draws are averaged.

All words that follow the same word are dealt to one place, so the restaurants of two and of one
word of context lie together and are drawn there. Only the restaurant without context has guests
from everywhere: its words are dealt to owners, which gather the customers that all places send and
tell each place how its words sit. A word that fills a place alone is dealt on by the word before
it; then its own restaurant is gathered by the owners too. Words are known by a 64-bit hash, so
nothing limits how many there are.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.language_id import fold
from fleetscope.llm.words import mixed, word_hashes, words_of

# The word and those before it.
GRAM = ["before_2", "before_1", "word"]
# With a discount of one half, the odds of a second table have a closed form (see `tables_of`).
DISCOUNT, STRENGTH = 0.5, 1.0
BURN_IN, DRAWS = 3, 4
# The word that ends every text; no real word is empty. Before the first word stands START.
END = b""
START = 0
# Letters of text whose words one place holds, words that a task packs at once, and texts that it cuts into words at once.
PLACE_LETTERS, BLOCK_WORDS, CUT_AT_ONCE = 12_000_000, 3_000_000, 250
# So many frequent words are known to all tasks by their number; blocks name the others.
COMMON = 2**16
# Sums of logarithms travel as whole numbers of this unit, so their order doesn't matter.
UNIT = 2.0**-32
BLOCK = f"place int, block bigint, doc_id array<bigint>, same array<bigint>, tokens array<bigint>, {', '.join(f'{x} binary' for x in ('doc', 'n', 'names', *GRAM))}"
SENT = "owner int, place int, context binary, word binary, customers binary, tables binary, n binary"
TOLD = "place int, owner int, customers binary, tables binary, n binary, totals binary"
SUMS = "block bigint, doc_id array<bigint>, same array<bigint>, tokens array<bigint>, doc binary, known binary, base binary, score binary, train_tokens bigint"


def packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed byte by byte: all lowest bytes first; leading zeros take no room."""
    parts = np.ascontiguousarray(values).view(np.uint64)
    width = (int(parts.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(parts.view(np.uint8).reshape(-1, 8)[:, :width].T)
    return struct.pack("<QB", len(parts), width) + (pa.compress(planes, "zstd", asbytes=True) if planes.size else b"")


def unpacked(data: bytes) -> np.ndarray:
    """The values that `packed` was given."""
    size, width = struct.unpack_from("<QB", data)
    out = np.zeros((size, 8), np.uint8)
    if size * width:
        out[:, :width] = np.frombuffer(pa.decompress(data[9:], size * width, "zstd", asbytes=True), np.uint8).reshape(width, size).T
    return out.view(np.int64).ravel()


def in_a_row(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all packed rows, and how many each row has."""
    parts = [unpacked(data) for data in column.to_pylist()]
    return np.concatenate(parts), np.array([len(x) for x in parts])


def text_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """How many words each text has, its end included, and a row for each of GRAM with the hashes of all."""
    found = [[*words_of(text), END] for text in texts]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    words = word_hashes([w for words in found for w in words]).view(np.int64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return sizes, np.stack([*(np.where(place >= back, np.roll(words, back), START) for back in range(len(GRAM) - 1, 0, -1)), words])


def grams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``before_2, before_1, word`` for every word and the end of each text, to be counted for `gram_chances`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CUT_AT_ONCE):
                yield pa.RecordBatch.from_arrays([*map(pa.array, text_grams(batch.column(0)[start:start + CUT_AT_ONCE].to_pylist())[1])], GRAM)

    return docs.select(text).mapInArrow(run, ", ".join(f"{n} bigint" for n in GRAM))


class Deal(NamedTuple):
    """How words are dealt: the number of places, the words that would fill one alone (sorted), and common words, most frequent first."""

    places: int
    hot: np.ndarray = np.zeros(0, np.int64)
    common: np.ndarray = np.zeros(0, np.int64)


def dealt(rows: np.ndarray, n: np.ndarray, doc: np.ndarray, keys: list[list], block: int, deal: Deal) -> Iterator[pa.RecordBatch]:
    """One row per place with the grams that belong there, in the order given; one of the rows has the ``keys`` of the texts."""
    home = mixed(rows[1].view(np.uint64))
    spread = np.isin(rows[1], deal.hot)
    home[spread] = mixed(home[spread] ^ rows[0][spread].view(np.uint64))
    home = (home % np.uint64(deal.places)).astype(np.min_scalar_type(deal.places))
    order = np.argsort(home, kind="stable")
    ends = np.cumsum(np.bincount(home, minlength=deal.places))
    common = pd.Index(deal.common)
    for place, at in enumerate(np.split(order, ends[:-1])):
        own = keys if place == block % deal.places else [None] * 3
        if len(at) or own is keys:
            numbers, names = pd.factorize(rows[:, at].ravel())
            label = common.get_indexer(names).astype(np.int64)
            rare = np.flatnonzero(label < 0)
            label[rare] = len(common) + np.arange(len(rare))
            values = [np.diff(doc[at], prepend=0), n[at], names[rare], *label[numbers].reshape(len(GRAM), -1)]
            yield pa.RecordBatch.from_pylist([dict(zip(BLOCK_SCHEMA.names, [place, block, *own, *map(packed, values)], strict=True))], BLOCK_SCHEMA)


def schema_of(fields: str) -> pa.Schema:
    """The Arrow schema of a Spark schema of the types used here."""
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in fields.split(", "))])


BLOCK_SCHEMA, SENT_SCHEMA, TOLD_SCHEMA, SUMS_SCHEMA = map(schema_of, (BLOCK, SENT, TOLD, SUMS))


def text_blocks(docs: DataFrame, deal: Deal) -> DataFrame:
    """All words of ``doc_id, same, learned, text``, packed by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Blocks are numbered within their task.
        block, held, words = TaskContext.get().partitionId() << 32, [], 0
        for part in (batch.slice(start, CUT_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, CUT_AT_ONCE)):
            held.append((part.select(["doc_id", "same", "learned"]), *text_grams(part.column("text").to_pylist())))
            words += held[-1][2].shape[1]
            if words >= BLOCK_WORDS:
                yield from block_of(held, block)
                block, held, words = block + 1, [], 0
        if held:
            yield from block_of(held, block)

    def block_of(held: list[tuple], block: int) -> Iterator[pa.RecordBatch]:
        keys, sizes = pa.Table.from_batches([x[0] for x in held]), np.concatenate([x[1] for x in held])
        own = [keys["doc_id"].to_pylist(), keys["same"].to_pylist(), sizes.tolist()]
        n, doc = np.repeat(keys["learned"].to_numpy(), sizes), np.repeat(np.arange(len(sizes)), sizes)
        rows = np.concatenate([x[2] for x in held], axis=1)
        held.clear()
        return dealt(rows, n, doc, own, block, deal)

    return docs.mapInArrow(run, BLOCK)


def tables_of(customers: np.ndarray, parent: np.ndarray, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Gibbs step: tables of a word, given its customers, its chance one level up and all ``tables`` of the restaurant.

    For n > 1 customers and a discount of one half, two tables are ``2 * (strength + tables / 2) *
    parent`` times as likely as one; further tables follow nearly as in a Poisson distribution.
    """
    out = np.minimum(customers, 1.0)
    more = np.flatnonzero(customers > 1)
    mean = 2 * (STRENGTH + DISCOUNT * tables[more]) * parent[more]
    out[more] = np.minimum(1.0 + rng.poisson(mean), customers[more])
    return out


def predictive(customers: np.ndarray, tables: np.ndarray, all_customers: np.ndarray, all_tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Chance of a word next, given how the customers of its restaurant sit."""
    return (customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * all_tables) * parent) / (STRENGTH + all_customers)


class Place:
    """The restaurants of one place. Rows are a context and a word; ``up`` leads to the row of the context without its first word.

    Everything is in the order of the hashes, so a repeated task draws the same.
    """

    def __init__(self, blocks: pa.Table, deal: Deal) -> None:
        names, rare = in_a_row(blocks["names"])
        common = len(deal.common)
        self.names, number = np.unique(np.concatenate([deal.common, names]), return_inverse=True)
        self.sizes = in_a_row(blocks["n"])[1]

        def numbers(column: str) -> np.ndarray:
            values = in_a_row(blocks[column])[0]
            values += np.repeat(np.cumsum(rare) - rare, self.sizes) * (values >= common)
            return number[values]

        count = max(len(self.names), 1)
        self.pairs, pair = np.unique(numbers("before_1") * count + numbers("before_2"), return_inverse=True)
        pair *= count
        pair += numbers("word")
        rows, self.row = np.unique(pair, return_inverse=True)
        del pair
        self.pair, self.word = np.divmod(rows, count)
        shorter, up = np.unique(self.pairs[self.pair] // count * count + self.word, return_inverse=True)
        before, word = np.divmod(shorter, count)
        self.words, top = np.unique(word, return_inverse=True)
        self.up, self.contexts = [up, top], [self.pair, before, np.zeros(len(self.words), np.int64)]
        self.n = np.bincount(self.row, in_a_row(blocks["n"])[0], len(rows))
        # What the owners gather: each word, and each row of the restaurants that several places share.
        self.shared = np.flatnonzero(np.isin(self.names[before], deal.hot))
        context = np.searchsorted(deal.hot, self.names[before[self.shared]]) + 1
        self.asked = np.concatenate([np.zeros(len(self.words), np.int64), context]), self.names[np.concatenate([self.words, word[self.shared]])]
        owner = (mixed(self.asked[1].view(np.uint64)) % np.uint64(deal.places)).astype(np.int64)
        self.order = np.argsort(owner, kind="stable")
        self.ends = np.cumsum(np.bincount(owner, minlength=deal.places))

    def seatings(self, tops: list[np.ndarray], rng: np.random.Generator, settle: Callable | None = None) -> Iterator[tuple[list, np.ndarray]]:
        """Customers and tables of each level, and the chance of each row, for one draw per item of ``tops``.

        These are the chances one level above the last one drawn. ``settle`` corrects the chances after one word.
        """
        last = 1 if settle else 2
        counts, parents = [self.n], [tops[0]]
        for up in self.up[:last]:
            counts.append(np.bincount(up, counts[-1]))
        for up in reversed(self.up[:last]):
            parents.insert(0, parents[0][up])
        # Restaurants start with one table for each word.
        totals = [np.bincount(context, n > 0) for context, n in zip(self.contexts, counts)]
        for top in tops:
            customers, seats = self.n, []
            for k in range(last + 1):
                tables = tables_of(customers, parents[k], totals[k][self.contexts[k]], rng)
                totals[k] = np.bincount(self.contexts[k], tables)
                seats.append((customers, tables))
                customers = np.bincount(self.up[k], tables) if k < last else None
            chance = top
            for k in range(last, -1, -1):
                parents[k], context = chance if k == last else chance[self.up[k]], self.contexts[k]
                customers, tables = seats[k]
                chance = predictive(customers, tables, np.bincount(context, customers)[context], totals[k][context], parents[k])
                if settle and k == 1:
                    chance = settle(chance, top)
            yield seats, chance


def judged(blocks: DataFrame, deal: Deal, words: int | None, told: Callable, schema: str) -> DataFrame:
    """What ``told(blocks, place, chance, seen, train_tokens, known_words)`` makes of each place, once its chances are drawn."""
    def send(blocks: pa.Table) -> pa.Table:
        here, place = Place(blocks, deal), blocks["place"][0].as_py()
        n = np.bincount(here.up[1], np.bincount(here.up[0], here.n))
        even = np.full(len(n), 1 / ((n > 0).sum() + 1))
        *_, (seats, _) = here.seatings([even] * BURN_IN, np.random.default_rng([0, place]))
        shared, none = here.shared, np.zeros(len(here.shared))
        values = [*here.asked, *(np.concatenate(x).astype(np.int64) for x in ((seats[2][0], seats[1][0][shared]), (0 * n, seats[1][1][shared]), (n, none)))]
        parts = zip(*(np.split(x[here.order], here.ends[:-1]) for x in values))
        return pa.Table.from_pylist([dict(zip(SENT_SCHEMA.names, [owner, place, *map(packed, part)], strict=True)) for owner, part in enumerate(parts)], SENT_SCHEMA)

    def gather(sent: pa.Table) -> pa.Table:
        owner = sent["owner"][0].as_py()
        sent = sent.sort_by("place")
        context, sizes = in_a_row(sent["context"])
        names, word = np.unique(in_a_row(sent["word"])[0], return_inverse=True)
        rows, at = np.unique(context * max(len(names), 1) + word, return_inverse=True)
        customers, tables, n = (np.bincount(at, in_a_row(sent[x])[0], len(rows)) for x in ("customers", "tables", "n"))
        # The tables of shared restaurants are those of all places. Without context, they are drawn here;
        # an owner has an even share of all words, which tells how many tables there are in all.
        top = slice(0, len(names))
        known = int((n > 0).sum())
        even, total, draws = np.full(len(names), 1 / ((words or known * deal.places) + 1)), known * deal.places, []
        rng = np.random.default_rng([1, owner])
        for _ in range(BURN_IN + DRAWS):
            tables[top] = tables_of(customers[top], even, np.full(len(names), total), rng)
            total = tables[top].sum() * deal.places
            draws.append(tables.copy())
        kept = np.array(draws[BURN_IN:])
        level = rows // max(len(names), 1)
        totals = [np.bincount(level, x, len(deal.hot) + 1) for x in (customers, *kept)]
        totals = packed(np.concatenate([[known, n.sum()], *totals]).astype(np.int64))
        ends = np.cumsum(sizes)[:-1]
        parts = zip(sent["place"].to_pylist(), *(np.split(x[..., at].astype(np.int64), ends, axis=-1) for x in (customers, kept, n)))
        return pa.Table.from_pylist([dict(zip(TOLD_SCHEMA.names, [place, owner, packed(c), packed(t.ravel()), packed(n), totals], strict=True))
                                     for place, c, t, n in parts], TOLD_SCHEMA)

    def judge(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        here, place = Place(blocks, deal), blocks["place"][0].as_py()
        answers = answers.sort_by("owner")
        back = np.argsort(here.order)
        customers, n = (in_a_row(answers[x])[0][back] for x in ("customers", "n"))
        tables = np.concatenate([unpacked(x).reshape(DRAWS, -1) for x in answers["tables"].to_pylist()], axis=1)[:, back]
        (known, train), totals = np.split(sum(unpacked(x) for x in answers["totals"].to_pylist()), [2])
        totals, level, size = totals.reshape(DRAWS + 1, -1), here.asked[0], len(here.words)
        even = 1 / ((words or known) + 1)
        tops = [predictive(customers[:size], t[:size], totals[0, 0], all_tables[0], even)[here.up[1]] for t, all_tables in zip(tables, totals[1:])]

        def settle(chance: np.ndarray, top: np.ndarray) -> np.ndarray:
            at = level[size:]
            chance[here.shared] = predictive(customers[size:], tables[0, size:], totals[0, at], totals[1, at], top[here.shared])
            return chance

        draws = here.seatings([tops[0]] * BURN_IN + tops, np.random.default_rng([2, place]), settle)
        chance = sum(chance for k, (_, chance) in enumerate(draws) if k >= BURN_IN) / DRAWS
        seen = n[:size][np.searchsorted(here.words, here.word)]
        return told(blocks, here, chance, seen, int(train), int(known))

    sent = blocks.groupBy("place").applyInArrow(send, SENT)
    answers = sent.groupBy("owner").applyInArrow(gather, TOLD)
    return blocks.groupBy("place").cogroup(answers.groupBy("place")).applyInArrow(judge, schema)


def gram_chances(counts: DataFrame, words: int) -> DataFrame:
    """``before_2, before_1, word, seen, chance`` for each gram: how often the word occurs anywhere, and its averaged probability after its context.

    ``counts`` has ``n`` for each gram; those to be judged that never occur have 0. ``words`` are the known ones.
    """
    deal = Deal(1 + counts.count() // BLOCK_WORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *rows, n = (column.to_numpy() for column in batch.columns)
            yield from dealt(np.stack(rows), n, np.zeros(len(n), np.int64), [None] * 3, 0, deal)

    def told(_: pa.Table, here: Place, chance: np.ndarray, seen: np.ndarray, *__: int) -> pa.Table:
        before_1, before_2 = np.divmod(here.pairs[here.pair], len(here.names))
        return pa.table([*(here.names[x] for x in (before_2, before_1, here.word)), seen, chance], [*GRAM, "seen", "chance"])

    blocks = counts.select(*GRAM, F.col("n").cast("bigint")).mapInArrow(run, BLOCK)
    return judged(blocks, deal, words, told, ", ".join(f"{x} bigint" for x in [*GRAM, "seen"]) + ", chance double")


def deal_for(docs: DataFrame, place_letters: int) -> Deal:
    """How to deal the words of ``doc_id, same, text``. Some two thousand texts tell which words are frequent; that only decides where and how words travel."""
    size = docs.agg(F.count("*").alias("texts"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("letters")).first()
    places = 1 + size.letters // place_letters
    if places == 1:
        return Deal(places)
    some = docs.where(F.pmod(F.xxhash64("doc_id", "same"), F.lit(1 + size.texts // 2000)) == 0)
    counts = grams(some).groupBy("word").count()
    total = F.broadcast(counts.agg(F.sum("count").alias("all")))
    common = counts.crossJoin(total).orderBy(F.desc("count"), "word").limit(COMMON).collect()
    hot = sorted(r.word for r in common if 2 * r["count"] * places > r["all"])
    return Deal(places, np.array(hot, np.int64), np.array([r.word for r in common], np.int64))


def score_texts(docs: DataFrame, learned: Column, text: str = "text", place_letters: int = PLACE_LETTERS) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each document.

    Both scores are log10 probabilities of the whole text and its end, by add-one word counts and by
    the model; 10 to the power of ``-score / n_tokens`` is the perplexity. ``n_known`` counts tokens
    that occur in training texts, those of the rows where ``learned`` holds. A null or empty text is just its end. Equal rows give
    one result. Without training texts every word is unknown, with probability one.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("same"), F.coalesce(learned, F.lit(False)).cast("bigint").alias("learned"), F.col(text).alias("text"))
    deal = deal_for(docs, place_letters)

    def told(blocks: pa.Table, here: Place, chance: np.ndarray, seen: np.ndarray, train: int, known: int) -> pa.Table:
        base = np.log10(train + known + 1) - np.log10(seen + 1)
        values, out = [(seen > 0).astype(np.int64), base, -np.log10(chance)], []
        for block, row in zip(blocks.select(SUMS_SCHEMA.names[:5]).to_pylist(), np.split(here.row, np.cumsum(here.sizes)[:-1])):
            doc = np.cumsum(unpacked(block["doc"]))
            first = np.flatnonzero(np.diff(doc, prepend=-1))
            known_here, *logs = (np.add.reduceat(x[row], first) if len(row) else x[:0] for x in values)
            sums = [known_here, *(np.rint(x / UNIT).astype(np.int64) for x in logs)]
            out.append(block | {"doc": packed(doc[first]), "train_tokens": train} | dict(zip(("known", "base", "score"), map(packed, sums), strict=True)))
        return pa.Table.from_pylist(out, SUMS_SCHEMA)

    def add_up(parts: pa.Table) -> pa.Table:
        keys = next(row for row in parts.select(["doc_id", "same", "tokens"]).to_pylist() if row["tokens"] is not None)
        doc, _ = in_a_row(parts["doc"])
        known, base, score = (np.zeros(len(keys["tokens"]), np.int64) for _ in range(3))
        for name, total in (("known", known), ("base", base), ("score", score)):
            np.add.at(total, doc, in_a_row(parts[name])[0])
        values = [keys["doc_id"], keys["same"], keys["tokens"], known, pa.repeat(parts["train_tokens"][0], len(known)), -base * UNIT, -score * UNIT]
        return pa.Table.from_arrays([pa.array(x, kind) if isinstance(x, list) else x for x, kind in zip(values, result.types, strict=True)], schema=result)

    fields = "doc_id bigint, same bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    result = schema_of(fields)
    sums = judged(text_blocks(docs, deal), deal, None, told, SUMS)
    return sums.groupBy("block").applyInArrow(add_up, fields).dropDuplicates(["doc_id", "same"]).drop("same")


def score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, fold(F.col("doc_id"), 7) != 2)
    return scored.select("doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"), *scored.columns[1:])
