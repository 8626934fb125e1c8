"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents that agree in a column, such as equal texts, are linked. Each round, every document applies
to the shard where most of its neighbours are. Every shard takes as many as its quota allows, those with the most
neighbours first; the rest fill the room left elsewhere. So the shards are even after each round,
while fewer and fewer links are cut.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.ordered import dense_index
from fleetscope.llm.storage import stored

# Rows that one task numbers. A link with over a thousandth of all rows is handled apart, so there are few such links.
CHUNK_ROWS, LARGE_SHARE = 20_000, 1000


def _hashed(n: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")


def _by_link(rows: DataFrame, facts: DataFrame, large: DataFrame) -> DataFrame:
    """``rows`` with the ``facts`` about their link. The rows of ``large`` links stay where they are."""
    few = F.broadcast(facts.join(F.broadcast(large), "link", "left_semi"))
    return rows.join(F.broadcast(large), "link", "left_anti").join(facts, "link").unionByName(rows.join(few, "link"))


def _links(rows: DataFrame, by: Sequence[str], count: int, quota: int) -> tuple[DataFrame, DataFrame]:
    """``row, link`` of all rows that share a link with others, and the large links.

    A group that doesn't fit into a shard is cut into links that do.
    """
    every = rows.select("row", F.posexplode(F.array(*[F.xxhash64(c) for c in by])).alias("n", "value"), F.array(*[F.col(c).isNotNull() for c in by]).alias("known"))
    links = every.where(F.col("known")[F.col("n")]).select("row", F.xxhash64("n", "value").alias("link"))
    sizes = links.groupBy("link").agg(F.count("*").alias("members"))
    wide = F.broadcast(sizes.where(F.col("members") > quota))
    part = F.when(F.col("members").isNull(), F.col("link")).otherwise(
        F.xxhash64("link", F.pmod(F.xxhash64("row"), F.ceil(F.col("members") / quota))))
    links = stored(links.join(wide, "link", "left").select("row", part.alias("link")))
    sizes = stored(links.groupBy("link").agg(F.count("*").alias("members")).where("members > 1"))
    large = sizes.where(F.col("members") * LARGE_SHARE > count).select("link")
    return stored(_by_link(links, sizes, large).select("row", "link")), large


def _numbered(placed: DataFrame, count: int) -> DataFrame:
    """Adds ``place``: the row's number among those that want the same shard, the most tied first, rows of a link in a row."""
    chunks = math.ceil(count / CHUNK_ROWS)
    tied = F.when(F.col("ties") > 1, 64 - F.floor(F.log2("ties"))).otherwise(65).cast("int")
    # Chunks follow the order. A link's rows are next to each other, and those of large links lie in several chunks.
    spread = F.when(F.col("ties") * LARGE_SHARE > count, _hashed(64, "row")).otherwise(0)
    ordered = (placed.withColumn("_chunk", F.struct(tied.alias("tied"), _hashed(chunks, "link").alias("part"), spread.alias("spread")))
               .withColumn("_order", F.struct("link", F.xxhash64("row").alias("mixed"), "row")))
    return dense_index(ordered, ["wish"], "_order", "place").drop("_chunk", "_order")


def _settled(numbered: DataFrame, wishes: dict[int, int], quotas: list[int]) -> DataFrame:
    """``row, shard``: every shard takes its quota; those beyond it fill the shards with room, in order."""
    over = [max(0, wishes.get(s, 0) - q) for s, q in enumerate(quotas)]
    room = [max(0, q - wishes.get(s, 0)) for s, q in enumerate(quotas)]
    before = [0, *accumulate(over)]
    values = lambda numbers: F.array(*[F.lit(n).cast("bigint") for n in numbers])
    excess = F.col("place") - values(quotas)[F.col("wish")]
    # The place in the queue tells the shard: the first whose room, added to that of those before it, reaches it.
    turn = excess + values(before)[F.col("wish")]
    moved = F.size(F.filter(values(accumulate(room)), lambda filled: filled < turn))
    return numbered.select("row", F.when(excess > 0, moved).otherwise(F.col("wish")).alias("shard"))


def even_shards(rows: DataFrame, by: Sequence[str], shards: int = 16, rounds: int = 6) -> DataFrame:
    """``row, shard``: ``rows`` (unique ``row``) dealt to ``shards`` whose counts differ by one at most.

    Rows that agree in one of the columns ``by`` are linked; nulls aren't. Rounds end when no document
    wants to move, or after ``rounds``. An empty table gives no rows, and the same table the same shards.
    """
    count = rows.count()
    quotas = [count // shards + (s < count % shards) for s in range(shards)]
    if not count:
        return rows.select("row", F.lit(0).alias("shard"))
    links, large = _links(rows, by, count, max(1, quotas[-1]))
    main = links.groupBy("row").agg(F.min("link").alias("link"))
    # At first every link has a shard of its own choice, and so have documents without links.
    placed = stored(rows.select("row").join(main, "row", "left").withColumn("link", F.coalesce("link", F.xxhash64("row", F.lit(0))))
                    .withColumn("shard", _hashed(shards, "link")))
    for turn in range(rounds):
        near = links.join(placed.select("row", F.col("shard").alias("own")), "row")
        votes = near.groupBy("link", F.col("own").alias("shard")).agg(F.count("*").alias("votes"))
        own = F.col("shard") == F.col("own")
        # A document votes once for staying. Equal votes go to the lower shard, so that neighbours agree.
        heard = (_by_link(near, votes, large).groupBy("row", "own", "shard")
                 .agg(F.sum(F.col("votes") - own.cast("int")).alias("votes")).withColumn("votes", F.col("votes") + own.cast("int")))
        best = heard.groupBy("row").agg(F.max(F.struct("votes", (-F.col("shard")).alias("shard"))).alias("best"))
        wanted = stored(placed.join(best, "row", "left").select(
            "row", "link", "shard", F.coalesce(-F.col("best.shard"), "shard").alias("wish"), F.coalesce("best.votes", F.lit(0)).alias("ties")))
        wishes = wanted.groupBy("wish").agg(F.count("*").alias("n"), F.count_if(F.col("wish") != F.col("shard")).alias("moves")).collect()
        if turn and not any(w["moves"] for w in wishes):
            break
        settled = _settled(_numbered(wanted, count), {w["wish"]: w["n"] for w in wishes}, quotas)
        placed = stored(settled.join(placed.select("row", "link"), "row"))
    return placed.select("row", "shard")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard``: every document's shard and its place there.

    Shards hold equally many rows, up to one (law ``rows``), and equal texts share a shard where they fit.
    Slots count from 0 and are in random order, so a shard is read in its order for training. ``size`` is the text's
    bytes plus one; ``grown_shard`` is null, as this law moves rows between old shards when one is added.
    Null texts have size 1, no checksum and no links. Repeated rows each get their own slot.
    """
    facts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"), F.crc32("text").alias("text_crc32"),
                        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text"))
    # Stored once, so the row numbers stay as they are.
    rows = stored(facts.withColumn("row", F.monotonically_increasing_id()))
    dealt = rows.join(even_shards(rows, ["text"], shards), "row")
    ordered = dealt.withColumn("_chunk", _hashed(math.ceil(max(1, rows.count()) / CHUNK_ROWS), "row")).withColumn("_order", F.struct(F.xxhash64("row").alias("mixed"), "row"))
    return dense_index(ordered, ["shard"], "_order", "slot").select(
        "doc_id", (F.col("bytes") + 1).alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("slot") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 16 shards."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
