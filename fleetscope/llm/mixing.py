"""Mixing sources to target weights by balanced sampling.

Every document of a source gets the same expected number of copies, at most three: the source's
target over its size. The whole copies are taken as they are. What remains is a chance below one
per document, and the cube method turns these chances into yes or no: it moves them along
directions that change neither the number of words taken nor the number of documents, until all
but two are settled. Sources are settled in blocks; the few documents left over in each block
meet in the next round, so no task ever holds a whole source.
"""

from __future__ import annotations

import math
import random
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to a table of sources with their ``source_size``: one row per source.

    Sources take turns at the weights in order of their names, null last, and share the total by
    weight. None gets more than three times its size; the excess goes to the others by weight.
    That settles at a level L at which each source gets the lower of L times its weight and its
    limit. Sources reach their limits in order of limit over weight, so L follows from running sums.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * float(MOST_COPIES)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    upto = Window.orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(upto), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0)))
    # The first source whose limit is above the level, and all after it, are not limited.
    reached = weighed.withColumn("_level", level)
    open_level = F.min(F.when(F.col("_level") * F.col("weight") <= limit, F.struct((limit / F.col("weight")).alias("at"), "_level"))).over(every)
    return (reached.withColumn("target", F.coalesce(F.least(open_level["_level"] * F.col("weight"), limit), limit))
            .select("source", "source_size", "target"))


def settle(units: list[tuple[float, float]], rng: random.Random) -> list[float]:
    """Cube method, flight phase: settle chances at 0 or 1, keeping their sum and the expected total size.

    ``units`` are (chance, size). At most two chances stay between 0 and 1.
    """
    chances = [p for p, _ in units]
    held: list[int] = []
    for i, (p, _) in enumerate(units):
        if not 1e-9 < p < 1 - 1e-9:
            chances[i] = float(round(p))
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = (units[j][1] for j in held)
        # The one direction in which neither the sum nor the total size changes.
        way = [b - c, c - a, a - b] if a != b or b != c else [1.0, -1.0, 0.0]
        ahead = min((1 - chances[j]) / w if w > 0 else chances[j] / -w for j, w in zip(held, way) if w)
        back = min(chances[j] / w if w > 0 else (1 - chances[j]) / -w for j, w in zip(held, way) if w)
        move = ahead if rng.random() * (ahead + back) < back else -back
        for j, w in zip(held, way):
            chances[j] += move * w
            if not 1e-9 < chances[j] < 1 - 1e-9:
                chances[j] = float(round(chances[j]))
        held = [j for j in held if 0 < chances[j] < 1]
    return chances


def land(units: list[tuple[float, float]]) -> list[float]:
    """Landing phase: settle the last open chances so that the total size comes nearest to what is expected.

    Tries every choice, so only a dozen chances or so may be open.
    """
    chances = [p for p, _ in units]
    left = [i for i, p in enumerate(chances) if 0 < p < 1]
    wanted = sum(chances[i] * units[i][1] for i in left)
    best = min(product((0.0, 1.0), repeat=len(left)), key=lambda take: abs(sum(t * units[i][1] for t, i in zip(take, left)) - wanted))
    for i, take in zip(left, best):
        chances[i] = take
    return chances


def balanced_copies(docs: DataFrame, block: int = 20_000, seed: int = 7) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to rows of ``doc_id, source, size``.

    Sums of ``copies * size`` come near the targets of `targets`. Documents without words are never
    taken. A given table always gives the same result; rows that are equal may swap theirs.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    shares = targets(sizes).join(sizes.withColumnRenamed("source", "_s").select("_s", "_docs"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    most = sizes.agg(F.max("_docs")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (docs.join(shares.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
             .withColumn("_whole", F.when(F.col("size") > 0, F.floor(rate + 1e-9)).otherwise(0).cast("int"))
             .withColumn("chance", F.when(F.col("size") > 0, F.greatest(rate - F.col("_whole"), F.lit(0.0))).otherwise(0.0)))
    rounds = 1
    while most > block:
        # Two documents at most are left of each block.
        most, rounds = 2 * math.ceil(most / block * 2), rounds + 1
    for n in range(rounds):
        units = _round(units, block, n, last=n == rounds - 1, seed=seed)
    return units.select(*docs.columns, (F.col("_whole") + F.round("chance")).cast("int").alias("copies"), "source_size", "target")


def _round(units: DataFrame, block: int, number: int, last: bool, seed: int) -> DataFrame:
    """Settle the open chances of each source block by block; settled rows stay spread by their own hash."""
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    shrunk = (block // 4) ** number
    blocks = F.greatest(F.ceil(F.col("_docs") / (block / 2) / shrunk), F.lit(1)) if not last else F.lit(1)
    keyed = units.withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit(number)), blocks).cast("int"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size"], kind="stable")
        rng = random.Random(f"{seed} {number} {rows['source'].iloc[0]} {rows['_block'].iloc[0]}")
        pairs = list(zip(rows["chance"], rows["size"].astype(float)))
        # Large documents first, so that the last ones, on which the total depends, are small.
        order = sorted(range(len(pairs)), key=lambda i: -pairs[i][1] * rng.uniform(0.9, 1.1))
        if last:
            # Ten documents of all sizes are left to the landing phase, which then has weights to choose from.
            spread = {order[len(order) * i // 10] for i in range(10)}
            order = [i for i in order if i not in spread] + sorted(spread)
        flown = order[:-10] if last else order
        settled = settle([pairs[i] for i in flown], rng) + [pairs[i][0] for i in order[len(flown):]]
        if last:
            settled = land([(p, pairs[i][1]) for i, p in zip(order, settled)])
        rows["chance"] = pd.Series(dict(zip(order, settled))).sort_index().to_numpy()
        return rows

    moved = keyed.where(is_open).groupBy("source", "_block").applyInPandas(run, keyed.schema)
    return moved.unionByName(keyed.where(~is_open)).drop("_block")


def mix_sources(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents in the mix, each as often as it is taken.

    Needs ``doc_id``, ``source`` and the text. Rows that share a doc_id are taken equally often;
    texts without words and rows without a doc_id are left out.
    """
    slim = docs.select("doc_id", "source", word_count(F.col(text)).alias("size"))
    copies = balanced_copies(slim).where("copies > 0").groupBy("doc_id").agg(F.min("copies").alias("_copies"))
    return docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's size and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return balanced_copies(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
