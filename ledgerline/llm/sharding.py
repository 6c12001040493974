"""Shards of nearly equal size in which equal texts stay together.

Equal texts form atoms that are never split: the atom of a text is one of
``ATOMS`` hash values. The atoms, in hash order, are cut into contiguous runs
so that the largest shard is as small as possible. The smallest feasible
capacity is found by binary search, with a greedy pass that checks each
candidate. Only the ``ATOMS`` sizes reach the driver, whatever the corpus size.

A text with so many copies that its atom exceeds an even share gets a shard of
its own, and the other shards divide the rest evenly.

NULL and empty texts count as equal and have zero bytes. An empty table gives
an empty result. Repeated rows each get a slot of their own.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import documents, staged, with_running_total

ATOMS = 1 << 16
#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs hold all ``sizes``."""
    ends = list(accumulate(sizes, initial=0))

    def feasible(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            if at == len(sizes):
                return True
        return False

    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if feasible(middle):
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """First item of each shard but the first: contiguous, none above the smallest capacity.

    Among the cuts that keep to that capacity, each shard gets the one nearest to
    an even share of what is left, so that the last shards aren't left short.
    """
    ends = list(accumulate(sizes, initial=0))
    capacity = smallest_capacity(sizes, shards)
    earliest = [len(sizes)]
    for _ in range(shards - 1):  # from the back: where each shard may begin at the earliest
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        even = ends[at] + (ends[-1] - ends[at]) / left
        cut = bisect_left(ends, even)
        if cut > at and even - ends[cut - 1] < ends[min(cut, len(sizes))] - even:
            cut -= 1
        last = bisect_right(ends, ends[at] + capacity) - 1
        at = min(max(cut, earliest[left - 1], at), last)
        cuts.append(at)
    return cuts


def place(sizes: dict[int, int], shards: int) -> Column:
    """The shard of column ``atom``, given each atom's size."""
    alone: dict[int, int] = {}
    rest, left = sum(sizes.values()), shards
    for atom, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        if left == 1 or size * left <= rest:
            break
        alone[atom] = shards - left
        rest, left = rest - size, left - 1
    atoms = sorted(set(sizes) - set(alone))
    starts = [atoms[i] if i < len(atoms) else ATOMS
              for i in minimax_cuts([sizes[a] for a in atoms], left)]
    shard = F.lit(len(alone))
    for start in starts:
        shard = shard + (F.col("atom") >= start).cast("int")
    for atom, own in alone.items():
        shard = F.when(F.col("atom") == atom, own).otherwise(shard)
    return shard.cast("int")


def balanced_shards(docs: DataFrame, shards: int, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and gapless slot of every row: ident, size, text_crc32, shard, slot."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = staged(docs.select(
        F.col(ident), (F.octet_length(content) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(content), F.lit(ATOMS)).cast("int").alias("atom")), "shard-rows")
    sizes = {r["atom"]: r["size"] for r in rows.groupBy("atom").agg(F.sum("size").alias("size")).collect()}
    placed = rows.withColumn("shard", place(sizes, shards)).drop("atom")
    return with_running_total(placed, "shard", 1, [ident, "text_crc32"], "slot")


def shard_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return balanced_shards(documents(spark, root), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
