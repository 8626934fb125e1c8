"""Benchmark items that leaked into training documents, whole or with a few edits.

If a passage differs from an item by at most k edits and the item is cut into k + 1 pieces, at
least one piece stands in the passage unchanged. So the pieces of all items are searched in one
go, and only around their hits is the edit distance worked out, with Myers' bit-parallel method.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.words import words_of

# Letters of benchmark text that one pass over the documents searches for.
PASS_LETTERS = 20_000_000


def plain(text: str | None) -> str:
    """The text's words in lower case with one blank between them."""
    return b" ".join(words_of(text)).decode()


class Item:
    """A benchmark item ready to be searched for with up to ``budget`` edits."""

    def __init__(self, item_id: int, text: str, errors: float) -> None:
        self.item_id, self.text, self.budget = item_id, text, math.floor(len(text) * errors)
        self.places: dict[str, int] = {}
        for i, letter in enumerate(text):
            self.places[letter] = self.places.get(letter, 0) | 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        """The budget plus one pieces, with their offsets."""
        cuts = [len(self.text) * i // (self.budget + 1) for i in range(self.budget + 2)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def nearest(self, passage: str) -> tuple[int, int]:
        """Fewest edits between the item and any part of ``passage``, and where the first such part ends."""
        size = len(self.text)
        full, top = (1 << size) - 1, 1 << size - 1
        up, down, edits = full, 0, size
        best, end = size, 0
        for i, letter in enumerate(passage, 1):
            same = self.places.get(letter, 0)
            diagonal = same | down
            across = ((same & up) + up ^ up) | same
            more, less = down | ~(across | up) & full, up & across
            edits += bool(more & top) - bool(less & top)
            more, less = more << 1 & full, less << 1 & full
            up, down = less | ~(diagonal | more) & full, more & diagonal
            if edits < best:
                best, end = edits, i
        return best, end


def piece_finder(items: list[Item]) -> ahocorasick.Automaton:
    """Finds every piece of every item; the value of a piece lists its items and offsets."""
    where: dict[str, list[tuple[int, int]]] = {}
    for n, item in enumerate(items):
        for offset, piece in item.pieces():
            where.setdefault(piece, []).append((n, offset))
    finder = ahocorasick.Automaton()
    for piece, places in where.items():
        finder.add_word(piece, (len(piece), places))
    finder.make_automaton()
    return finder


def leaks_in(text: str, items: list[Item], finder: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """``(item, edits, end)`` for each item that the plain text holds; the passage with the fewest edits, then the first."""
    found: dict[int, tuple[int, int]] = {}
    seen: set[tuple[int, int]] = set()
    for last, (size, places) in finder.iter(text):
        for n, offset in places:
            item = items[n]
            # Starts are compared in groups of neighbours, each once. An item that lacks its front starts before the text.
            group = (last + 1 - size - offset) // (item.budget + 1)
            if (n, group) in seen or found.get(n, (1,))[0] == 0:
                continue
            seen.add((n, group))
            start = group * (item.budget + 1)
            begin = max(0, start - item.budget)
            edits, end = item.nearest(text[begin:start + len(item.text) + 2 * item.budget])
            if edits <= item.budget:
                found[n] = min(found.get(n, (edits, begin + end)), (edits, begin + end))
    return [(items[n].item_id, *x) for n, x in sorted(found.items())]


def whole_lines(text: str, short: dict[str, list[int]]) -> Iterator[tuple[int, int]]:
    """``(item, last word)`` of each short item's first line in the text that says just that."""
    seen: set[str] = set()
    words = 0
    for line in text.split("\n"):
        line = plain(line)
        words += line.count(" ") + 1 if line else 0
        if line in short and line not in seen:
            seen.add(line)
            yield from ((item, words) for item in short[line])


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", errors: float = 0.05, shortest: int = 40) -> DataFrame:
    """``doc_id, item_id, edits, last_word`` for each document and benchmark item that it holds.

    An item may differ by ``errors`` of its letters; case and white space don't count.
    ``last_word`` counts the document's words up to the end of the passage. Items under ``shortest``
    letters are phrases that any text may use, so they only count where a whole line says just that.
    Null and empty items are nowhere; null and empty documents hold none. Repeated documents each
    give their rows; repeated items give one.
    """
    spark = docs.sparkSession
    usable = benchmark.where("item_id is not null and text is not null").select("item_id", "text").dropDuplicates()
    letters = usable.agg(F.sum(F.char_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(letters / PASS_LETTERS))
    result = None
    for n in range(passes):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).collect()
        shared = spark.sparkContext.broadcast(sorted({(r["item_id"], plain(r["text"])) for r in rows}))

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            items = [Item(i, t, errors) for i, t in shared.value if len(t) >= shortest]
            finder = piece_finder(items) if items else None
            short: dict[str, list[int]] = {}
            for i, t in shared.value:
                if 0 < len(t) < shortest:
                    short.setdefault(t, []).append(i)
            for batch in batches:
                out = []
                for doc_id, value in zip(batch["doc_id"], batch["text"]):
                    words = plain(value)
                    if finder and words:
                        out += [(doc_id, item, edits, words.count(" ", 0, end) + 1) for item, edits, end in leaks_in(words, items, finder)]
                    if short and words:
                        out += [(doc_id, item, 0, last) for item, last in whole_lines(value, short)]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "edits", "last_word"])

        found = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.col(text).alias("text")).mapInPandas(
            run, "doc_id bigint, item_id bigint, edits int, last_word bigint")
        result = found if result is None else result.unionByName(found)
    return result


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return docs.join(find_leaks(docs, benchmark, text).select("doc_id").distinct(), "doc_id", "left_anti")


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of edits."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
