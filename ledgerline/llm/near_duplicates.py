"""Exact Jaccard join of near-duplicate texts in the metric space of their shingle sets.

Two texts link when their sets of ``WORDS``-word shingles share at least
``SIMILARITY`` percent of their union. Jaccard distance is a metric, so pivots divide
the space, and the triangle inequality tells which texts must meet.

* The first pivots are sets of one shingle. The nearest of them to a text are its own
  shingles, and ties go to the rarest, which defines the text's region. A neighbour
  may lack up to a fifth of the shingles and so lie in another region; the text is
  therefore replicated to that many of its next rarest shingles. Two texts that
  link share at least one region.
* Within a region the text with the fewest shingles of its own becomes a pivot, and
  every text's distance to it is computed. Texts within the link distance r of the
  pivot form one component and need no comparison with each other. Texts of other
  components become the next pivots. They are compared only with texts whose distance
  to the first pivot differs from theirs by at most r, until each region holds a
  single component or has no pivot left.

No link between components is missed and none is guessed; a group of any size
needs about one comparison for each member. Texts with the same set count as one throughout.

Texts without words have an empty set and link with nothing. Texts with fewer words
than a shingle have one shingle, the whole sequence. Equal digests of 64 bits count
as equal shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from ledgerline.llm.parts import bucket_of, dealt, gathered, joined, opened, slices
from ledgerline.llm.tables import chosen_rows, documents, numbered, staged
from ledgerline.llm.words import Texts, mixed, word_hashes
from ledgerline.operators.components import component_roots

WORDS = 5
#: Bytes of text whose words are hashed at once.
HASHED_BYTES = 1 << 19
SIMILARITY = 80
#: Each round of a region has so many times the pivots of the one before.
MORE_PIVOTS = 64
#: Numbers of 64 bits in a text's sketch, which bounds how far sets differ before they are compared.
SKETCH = 16
#: Parts into which the copies of one set are dealt when they get their group.
SALTS = 64


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and digest of each text's distinct shingles, in order of both."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for block in texts.blocks(HASHED_BYTES):  # hashing takes some hundred bytes for each of the text
        owner, digest = _block_shingles(block)
        found.append((owner + block.first, digest))
    owner, digest = (np.concatenate(x) for x in zip(*found))
    return owner, digest


def _block_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    _, owner, words = word_hashes(texts, lower=True)
    counts = np.bincount(owner, minlength=len(texts.starts) - 1)
    starts = np.cumsum(counts) - counts
    found = []
    for length in range(1, WORDS + 1):
        at = starts[counts == length] if length < WORDS else \
            np.flatnonzero(owner[WORDS - 1:] == owner[:1 - WORDS]) if len(owner) >= WORDS else starts[:0]
        digest = np.full(len(at), length, np.uint64)
        for shift in range(length):
            digest = mixed(digest * np.uint64(3) + words[at + shift])
        found.append((owner[at], digest))
    owner, digest = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((digest, owner))
    owner, digest = owner[order], digest[order]
    new = np.concatenate([[True], (digest[1:] != digest[:-1]) | (owner[1:] != owner[:-1])])[:len(owner)]
    return owner[new], digest[new]


SPREAD = "bucket int, part int, digests binary, counts binary"


def _spread(rows: list[tuple]) -> pa.Table:
    kinds = [("bucket", pa.int32()), ("part", pa.int32()), ("digests", pa.binary()), ("counts", pa.binary())]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], [k for k, _ in kinds])


def _ask_spread(buckets: int):
    """How many texts of a part hold each shingle: lower digest halves and counts up to 255."""
    def ask(table: pa.Table) -> pa.Table:
        digests, counts = np.unique(shingles(opened(table)[1])[1], return_counts=True)
        part, counts = table["part"][0].as_py(), np.minimum(counts, 255).astype(np.uint8)
        return _spread([(bucket, part, digests[at].astype("<u4").tobytes(), counts[at].tobytes())
                        for bucket, at in slices(bucket_of(digests, buckets))])
    return ask


def _sum_spread(table: pa.Table) -> pa.Table:
    """To each part, its shingles that several texts hold, with the count's number of bits."""
    digests = gathered(table["digests"], "<u4")
    _, group = np.unique(joined(digests, "<u4"), return_inverse=True)
    total = np.bincount(group, joined(gathered(table["counts"], np.uint8), np.uint8))[group]
    bits = np.frexp(total)[1].astype(np.uint8)
    rows, at = [], 0
    for bucket, part, own in zip(table["bucket"].to_pylist(), table["part"].to_pylist(), digests):
        shared = total[at:at + len(own)] > 1
        rows.append((bucket, part, own[shared].tobytes(), bits[at:at + len(own)][shared].tobytes()))
        at += len(own)
    return _spread(rows)


SETS = "id long, n_shingles long, same long, own int, shingles binary"


def _ranked_sets(buckets: int):
    """Each text's set, rarest shingles first; no set where too few shingles occur elsewhere for any link."""
    def rank(docs: pa.Table, answers: pa.Table) -> pa.Table:
        _, texts = opened(docs)
        owner, digests = shingles(texts)
        known = [np.frombuffer(x.as_buffer(), "<u4").astype(np.uint64) | np.uint64(bucket << 32)
                 for bucket, x in zip(answers["bucket"].to_pylist(), answers["digests"])]
        bits, known = joined(gathered(answers["counts"], np.uint8), np.uint8), joined(known, np.uint64)
        order = np.argsort(known)
        known, bits = np.append(known[order], np.uint64(2**64 - 1)), np.append(bits[order], 0)
        key = bucket_of(digests, buckets).astype(np.uint64) << np.uint64(32) | digests & np.uint64(0xFFFFFFFF)
        at = np.searchsorted(known, key)
        spread = np.where(known[at] == key, bits[at], 0)
        order = np.lexsort((digests, spread, owner))
        digests, spread = digests[order], spread[order]
        size = np.bincount(owner, minlength=len(docs))
        own = np.bincount(owner, spread == 0, len(docs)).astype(np.int32)
        same = np.zeros(len(docs), np.uint64)
        np.add.at(same, owner, mixed(digests))
        ends = np.cumsum(size)
        sets = [digests[e - n:e].tobytes() if n and 100 * (n - o) >= SIMILARITY * n else None
                for e, n, o in zip(ends.tolist(), size.tolist(), own.tolist())]
        return pa.table({"id": docs["id"], "n_shingles": pa.array(size), "same": pa.array(same.view(np.int64)),
                         "own": pa.array(own), "shingles": pa.array(sets, pa.binary())})
    return rank


def shingle_sets(docs: DataFrame, ident: str, text: str) -> DataFrame:
    """For every row: id, n_shingles, same (equal for equal sets), own (shingles found nowhere else), shingles."""
    rows, buckets = dealt(docs, ident, text)
    by_part = rows.groupBy("part")
    spread = by_part.applyInArrow(_ask_spread(buckets), SPREAD).groupBy("bucket").applyInArrow(_sum_spread, SPREAD)
    return staged(by_part.cogroup(spread.groupBy("part")).applyInArrow(_ranked_sets(buckets), SETS), "shingle-sets")


@F.arrow_udf(ArrayType(LongType()))
def _regions(sets: pa.Array, own: pa.Array) -> pa.Array:
    """The rarest shingles, as many as a linked text can lack and one more, without those found nowhere else."""
    regions = []
    for digests, alone in zip(gathered(sets, np.int64), own.to_pylist()):
        needed = -(-SIMILARITY * len(digests) // 100)
        regions.append(digests[alone:len(digests) - needed + 1])
    return pa.array(regions, pa.list_(pa.int64()))


@F.arrow_udf(ArrayType(LongType()))
def _sketches(sets: pa.Array, own: pa.Array) -> pa.Array:
    """One bit for each hash class: whether it has an odd number of the shingles that also occur elsewhere."""
    bits = [np.bincount((digests[alone:] % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
            for digests, alone in zip(gathered(sets, np.uint64), own.to_pylist())]
    return pa.array([np.packbits(odd.astype(np.uint8)).view(np.int64) for odd in bits], pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def _distance(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard distance; linked texts have at most 1 - SIMILARITY / 100, exactly."""
    distances = []
    for a, b in zip(gathered(left, np.uint64), gathered(right, np.uint64)):
        common = len(np.intersect1d(a, b, assume_unique=True))
        union = len(a) + len(b) - common
        distance = 1 - common / union
        linked = 100 * common >= SIMILARITY * union
        distances.append(min(distance, LINK) if linked else max(distance, np.nextafter(LINK, 1)))
    return pa.array(distances, pa.float64())


LINK = 1 - SIMILARITY / 100
#: More than the rounding error of a sum of distances.
ROUNDING = 1e-9


def _open_regions(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the regions that hold several components, with root and main.

    ``main`` is the largest component in the region, NULL if all are single texts.
    Of regions with the same members one is enough.
    """
    rooted = (members.join(roots.withColumnRenamed("node", "text"), "text", "left")
              .withColumn("root", F.coalesce("root", "text")))
    shares = rooted.groupBy("region", "root").agg(
        F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("text")).alias("mark"),
        F.bit_xor(F.xxhash64("text", F.lit(1))).alias("mark2"))
    regions = shares.groupBy("region").agg(
        F.count(F.lit(1)).alias("roots"), F.max(F.struct("texts", "root")).alias("largest"),
        F.bit_xor("mark").alias("mark"), F.bit_xor("mark2").alias("mark2")).where("roots > 1")
    chosen = regions.groupBy("mark", "mark2").agg(F.min(F.struct("region", "largest")).alias("one"))
    main = F.when(F.col("one.largest.texts") > 1, F.col("one.largest.root"))
    return staged(rooted.join(chosen.select("one.region", main.alias("main")), "region"), "regions")


def _pivots(members: DataFrame, each: int) -> DataFrame:
    """In each region, the texts outside the main component with the fewest shingles of their own."""
    rank = F.row_number().over(Window.partitionBy("region").orderBy("own", "text"))
    return (members.where("main IS NULL OR root != main").withColumn("rank", rank).where(F.col("rank") <= each)
            .select("region", *[F.col(c).alias(f"pivot_{c}") for c in ("text", "own", "size", "root", "far", "sketch")]))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Distance of each pair (a, b) of texts."""
    side = lambda name, content: sets.select(F.col("same").alias(name), F.col("shingles").alias(content))
    return staged(pairs.select("a", "b").distinct().join(side("a", "left"), "a").join(side("b", "right"), "b")
                  .select("a", "b", _distance("left", "right").alias("distance")), "distances")


def _may_link() -> Column:
    """Whether a member and a pivot of other components can be within the link distance.

    By the triangle inequality their distances to the region's first pivot differ by no
    more. Neither's own shingles are common to both, but all count in the union. And
    each bit in which their sketches differ stands for a shingle that only one has.
    """
    differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("pivot_sketch")[i])) for i in range(SKETCH)),
                    F.col("own") + F.col("pivot_own"))
    enough = lambda a, b: (100 * (F.col(f"{a}size") - F.col(f"{a}own"))
                           >= SIMILARITY * (F.col(f"{a}size") + F.col(f"{b}own")))
    return ((F.col("root") != F.col("pivot_root")) & enough("", "pivot_") & enough("pivot_", "")
            & (F.abs(F.col("far") - F.col("pivot_far")) <= LINK + ROUNDING)
            & ((100 + SIMILARITY) * differing <= (100 - SIMILARITY) * (F.col("size") + F.col("pivot_size"))))


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` once ``links`` have joined some components; only these are worked on."""
    end = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    between = links.join(end("a"), "a", "left").join(end("b"), "b", "left").select(
        F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    found = component_roots(between, staged)
    moved = (roots.join(found.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
             .select("node", F.coalesce("next", "root").alias("root")))
    return staged(moved.unionByName(found.join(roots, "node", "left_anti")), "merged-roots")


def linked_components(sets: DataFrame) -> DataFrame:
    """Components that near-duplicate links form, as node and root.

    ``sets`` has one row for each distinct set: same, size, own and shingles.
    """
    ordered = {"a": F.least("text", "pivot_text"), "b": F.greatest("text", "pivot_text")}
    roots = component_roots(sets.select(F.col("same").alias("a"), F.col("same").alias("b")).limit(0), staged)
    placed = sets.select(F.col("same").alias("text"), "size", "own", F.lit(None).cast("double").alias("far"),
                         _regions("shingles", "own").alias("regions"), _sketches("shingles", "own").alias("sketch"))
    members = _open_regions(placed.withColumn("region", F.explode("regions")).drop("regions"), roots)
    first = _pivots(members, 1)
    met = staged(members.drop("far").join(first, "region").where("text != pivot_text").withColumns(ordered), "met")
    compared = _compared(met, sets)
    roots = component_roots(compared.where(F.col("distance") <= LINK), staged)
    members = met.join(compared, ["a", "b"]).select(
        "region", "text", "size", "own", F.col("distance").alias("far"), "sketch")
    each = MORE_PIVOTS
    while True:
        members = _open_regions(members, roots)
        if members.isEmpty():
            return roots
        pivots = staged(_pivots(members, each), "pivots")
        pairs = members.join(pivots, "region").where(_may_link()).select(
            *[column.alias(name) for name, column in ordered.items()])
        compared = _compared(pairs, sets)
        roots = _merged(roots, compared.where(F.col("distance") <= LINK).select("a", "b"))
        members = (members.join(pivots.select("region", F.col("pivot_text").alias("text")), ["region", "text"], "left_anti")
                   .drop("root", "main"))
        each *= MORE_PIVOTS


def near_duplicate_groups(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ident, n_shingles and component_id, the smallest id that links lead to."""
    rows = shingle_sets(docs, ident, text)
    candidates = rows.where("shingles IS NOT NULL")
    distinct = staged(candidates.select("same", F.col("n_shingles").alias("size"), "own", "shingles").dropDuplicates(["same"]), "distinct-sets")
    roots = linked_components(distinct)
    salt: Column = F.pmod(F.xxhash64("id"), F.lit(SALTS))
    parts = candidates.groupBy("same", salt.alias("salt")).agg(F.min("id").alias("least"))
    groups = staged(parts.groupBy("same").agg(F.min("least").alias("least"))
                    .join(roots.withColumnRenamed("node", "same"), "same", "left")
                    .withColumn("root", F.coalesce("root", "same")), "groups")
    named = groups.join(groups.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    # a set with very many copies reaches its rows through one row for each part
    by_part = parts.select("same", "salt").join(named.select("same", "component_id"), "same")
    grouped = (candidates.withColumn("salt", salt).join(by_part, ["same", "salt"])
               .select("id", "n_shingles", "component_id"))
    alone = rows.where("shingles IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).withColumnRenamed("id", ident)


def without_near_duplicates(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id, with the columns of ``docs``."""
    held = numbered(docs, "near-documents")
    groups = near_duplicate_groups(held.select("row", F.col(f"doc.`{text}`").alias("text")), "row", "text")
    ids = held.select("row", F.col(f"doc.`{ident}`").alias("id"))
    first = F.struct(F.col("id").isNull(), "id", "row")
    kept = ids.join(groups, "row").groupBy("component_id").agg(F.min(first).alias("first"))
    return chosen_rows(held, kept.select("first.row"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, root))
