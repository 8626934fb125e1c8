"""Finding, listing and masking spans of text with built-in SQL functions.

A span is ``struct<start:int, end:int, kind:string, text:string>``: code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,kind:string,text:string>>"
# Matches that are placed together.
BLOCK = 64


class SpanKind(NamedTuple):
    """A pattern, and what a match (its text) must fulfil to be kept.

    ``hints`` are strings of which every match holds one; a text without any is not searched.
    """

    name: str
    pattern: str
    keep: Callable[[Column], Column] = lambda match: F.lit(True)
    hints: Sequence[str] = ()


def with_spans(df: DataFrame, text: str, kinds: Sequence[SpanKind], into: str) -> DataFrame:
    """Add the array ``into`` of the spans of all ``kinds`` in the column ``text``, in order of start, then kind.

    Per kind, matches are leftmost and don't overlap; one that ``keep`` refuses is dropped and the
    search goes on behind it. A null text has no spans. ``df`` keeps its other columns.
    """
    columns = df.columns
    whole = F.coalesce(F.col(text), F.lit(""))
    df = df.select("*", *[_found(whole, k).alias(f"_found_{k.name}") for k in kinds])
    # The text between matches gives their places: Spark has no function for the offsets themselves.
    df = df.select("*", *[F.when(F.size(f"_found_{k.name}") > 0, F.split(whole, k.pattern, -1)).alias(f"_gaps_{k.name}")
                          for k in kinds])
    spans = [F.when(F.size(f"_found_{k.name}") > 0, _placed(k)).otherwise(F.array().cast(SPANS)) for k in kinds]
    order = {k.name: i for i, k in enumerate(kinds)}
    return df.select(*columns, _sorted(F.concat(*spans), order).alias(into))


def _found(whole: Column, kind: SpanKind) -> Column:
    found = F.regexp_extract_all(whole, F.lit(kind.pattern), F.lit(0))
    if not kind.hints:
        return found
    hinted = reduce(Column.__or__, [F.contains(whole, F.lit(h)) for h in kind.hints])
    return F.when(hinted, found).otherwise(F.array().cast("array<string>"))


def _folded(items: Column, step: Callable[[Column, Column, Column], Column], kind: str,
            near: Callable[[Column, Column], Column] = lambda at, block: F.lit(0)) -> Column:
    """Fold ``items``, of which there is at least one, into ``struct(at, out)``: a place and an array of type ``kind``.

    Each ``step`` may append to the array, which copies it. So blocks of items are folded on their own, and
    long arrays are copied once per block. ``near`` makes what all steps of a block share, from its place and items.
    """
    empty = F.array().cast(kind)

    def blocks(every: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(every) - 1) / BLOCK).cast("int")), lambda i: F.slice(every, i * BLOCK + 1, F.lit(BLOCK)))

    def whole(acc: Column, block: Column) -> Column:
        start = F.struct(acc["at"].alias("at"), empty.alias("out"))
        part = F.transform(F.array(near(acc["at"], block)), lambda shared: F.aggregate(block, start, lambda a, x: step(a, x, shared)))
        return F.get(F.transform(part, lambda x: F.struct(x["at"].alias("at"), F.concat(acc["out"], x["out"]).alias("out"))), 0)

    # As the item of an array, `items` is worked out once, not for each block.
    return F.get(F.transform(F.array(items), lambda every: F.aggregate(blocks(every), F.struct(F.lit(0).alias("at"), empty.alias("out")), whole)), 0)


def _placed(kind: SpanKind) -> Column:
    def step(acc: Column, x: Column, _: Column) -> Column:
        begin = acc["at"] + F.char_length(x["gap"])
        end = begin + F.char_length(x["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind.name).alias("kind"), x["match"].alias("text"))
        return F.struct(end.alias("at"), F.when(kind.keep(x["match"]), F.array_append(acc["out"], span)).otherwise(acc["out"]).alias("out"))

    found, gaps = F.col(f"_found_{kind.name}"), F.col(f"_gaps_{kind.name}")
    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return _folded(pairs, step, SPANS)["out"]


def _sorted(spans: Column, order: dict[str, int]) -> Column:
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), rank[s["kind"]].alias("b"), s.alias("span")))
    return F.when(F.size(spans) > 1, F.transform(F.array_sort(keyed), lambda x: x["span"])).otherwise(spans)


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def clear_of(spans: Column, taken: Column) -> Column:
    """Those of ``spans`` that overlap none of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))


def merged(first: Column, second: Column, kinds: Sequence[str]) -> Column:
    """Both arrays of spans as one, in order of start, then of the kind's place in ``kinds``."""
    return _sorted(F.concat(first, second), {k: i for i, k in enumerate(kinds)})


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span, given in order, replaced by its kind in angle brackets; overlapping ones become one."""
    def step(acc: Column, s: Column, near: Column) -> Column:
        fresh = F.concat(acc["out"], F.array(F.substring(near["text"], acc["at"] - near["at"] + 1, s["start"] - acc["at"]),
                                             F.concat(F.lit("<"), s["kind"], F.lit(">"))))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"))

    # Finding a place in a text takes longer the further back it is, so each block of spans cuts out its own part first.
    def part(at: Column, block: Column) -> Column:
        return F.struct(at.alias("at"), F.substring(text, at + 1, F.array_max(F.transform(block, lambda s: s["end"])) - at).alias("text"))

    done = F.array(_folded(spans, step, "array<string>", part))
    joined = F.transform(done, lambda x: F.concat(F.array_join(x["out"], ""), F.substring(text, x["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, F.get(joined, 0)).otherwise(text)
