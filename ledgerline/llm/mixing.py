"""Mixing sources to target shares of the corpus.

Each source's documents are laid end to end in a repeatable pseudorandom order
and cut into blocks of equal length. The mix has one slot for each block that it
takes. Every slot is thrown into an output shard by a seeded hash, so each
shard's counts of the sources are a multinomial draw whose totals meet the
targets. A source's slots pass through a pseudorandom permutation of its block
numbers, a new one for each pass over the source, and are joined to the blocks
by number. No block is taken a second time before all have been taken once.

Sources weigh 1, 2, 3, 1, 2, 3, ... in code-point order, NULL last. No target
exceeds ``MOST_PASSES`` times its source; what is above is shared out again by
weight. Documents without words take no part and keep ``taken`` 0. Repeated rows
are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import WORD, documents, numbered, staged, with_running_total

#: Words in a block, at most.
BLOCK_WORDS = 512
#: A source is repeated so many times at most.
MOST_PASSES = 3
#: Slots that one task spells out at a time.
RUN = 1 << 16
MOST_TASKS = 4096
#: Rounds of the block permutation.
ROUNDS = 24


def source_targets(rows: DataFrame) -> DataFrame:
    """Per source: number, source_size, target and the cutting into blocks.

    Filling by weight up to a cap: in order of cap over weight, a source is capped
    if an even filling of what the capped ones before it leave would exceed its cap.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy("room", "number")
    sizes = (rows.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("number", F.row_number().over(ordered))
             .withColumn("weight", (F.col("number") - 1) % 3 + 1)
             .withColumn("cap", F.col("source_size") * MOST_PASSES)
             .withColumn("room", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    filled = sizes.withColumn("level", level).withColumn("capped", F.col("level") >= F.col("room"))
    shared = F.min_by(F.when(~F.col("capped"), F.col("level")),
                      F.when(~F.col("capped"), F.struct("room", "number"))).over(everything)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    return (filled.withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * shared)
                              .cast("double"))
            .withColumn("block_words", F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.greatest(F.lit(1), blocks))))
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words")))
            .select("source", "number", "source_size", "target", "block_words", "blocks"))


def permuted(position: Column, count: Column, *key: Column) -> Column:
    """A keyed permutation of 0 to ``count`` - 1: rounds that swap pairs or leave them.

    In each round every number has one partner, and a hash of the pair decides
    for both whether they change places.
    """
    def one_round(x: Column, n: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, n), count) - x, count)
        swap = F.pmod(F.xxhash64(*key, n, F.greatest(x, partner), F.lit("swap")), F.lit(2)) == 1
        return F.when(swap, partner).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), position.cast("long"), one_round)


def slot_runs(targets: DataFrame) -> DataFrame:
    """Each source's slots in runs of ``RUN``: a few rows, which many tasks then spell out."""
    wanted = F.round("target").cast("long")
    runs = (targets.where("source_size > 0")
            .withColumn("whole", F.floor(wanted / F.col("block_words")).cast("long"))
            .withColumn("rest", wanted - F.col("whole") * F.col("block_words"))
            .withColumn("slots", F.col("whole") + (F.col("rest") > 0).cast("long")).where("slots > 0")
            .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / RUN)))))
    # given a number of partitions, Spark doesn't join the small rows into one task again
    return runs.repartition(max(1, min(runs.count(), MOST_TASKS)), "number", "run")


def mix_slots(targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """The mix's slots: number (of the source), slot, shard, pass, block, words taken of it.

    They are written, so that Spark joins them by their real size and not by that of their runs.
    """
    last = F.least(F.col("slots"), (F.col("run") + 1) * RUN) - 1
    slots = slot_runs(targets).withColumn("slot", F.explode(F.sequence(F.col("run") * RUN, last)))
    again = F.floor(F.col("slot") / F.col("blocks")).cast("long")
    return staged(slots.select(
        "number", "slot", F.pmod(F.xxhash64(F.lit(seed), "number", "slot"), F.lit(shards)).alias("shard"),
        again.alias("pass"),
        permuted(F.col("slot") - again * F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("number"), again)
        .alias("block"),
        F.when(F.col("slot") < F.col("whole"), F.col("block_words")).otherwise(F.col("rest")).alias("words")), "mix-slots")


def taken_stretches(rows: DataFrame, targets: DataFrame, slots: DataFrame) -> DataFrame:
    """For each document (row) and slot that takes words of it: shard, slot, pass, first (from 0) and words."""
    numbered = rows.where("size > 0").join(
        targets.select(F.col("source").alias("of"), "number", "block_words"), F.col("source").eqNullSafe(F.col("of")))
    placed = with_running_total(numbered.drop("source", "of"), "number", F.col("size"), ["key", "row"], "start",
                                cell=["key"])
    end = F.col("start") + F.col("size")
    parts = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / F.col("block_words")), F.floor((end - 1) / F.col("block_words")))))
    block_start = F.col("block") * F.col("block_words")
    first = F.greatest(F.col("start"), block_start)
    return (parts.join(slots, ["number", "block"])
            .select("row", "shard", "slot", "pass", (first - F.col("start")).alias("first"),
                    (F.least(end, block_start + F.col("words")) - first).alias("words"))
            .where("words > 0"))


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix(rows: DataFrame, shards: int = 64, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Targets and taken stretches for a written table of row, source, size and key.

    ``key`` is a hash of the document, which decides its place in the source; ``row`` only
    tells equal keys apart, so the mix is the same however the table's files are divided.
    """
    targets = staged(source_targets(rows), "mix-targets")
    return targets, taken_stretches(rows.select("row", "source", "size", "key"), targets, mix_slots(targets, shards, seed))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", ident: str = "doc_id") -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    Each pass over a source gives a document again, with the words that the pass
    takes of it and the white space before them. A column ``n_chars`` is counted anew.
    """
    held = numbered(docs, "mix-documents")
    sizes = staged(held.select("row", F.col(f"doc.`{source}`").alias("source"),
                               word_count(f"doc.`{text}`").alias("size"),
                               F.xxhash64(f"doc.`{ident}`", f"doc.`{text}`").alias("key")), "mix-sizes")
    stretches = mix(sizes)[1].groupBy("row", "pass").agg(
        F.sort_array(F.collect_list(F.struct("first", "words"))).alias("parts"), F.sum("words").alias("taken"))
    body = F.col(f"doc.`{text}`")
    words = F.regexp_extract_all(body, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(
        F.col("pieces"), (p["first"] + 1).cast("int"), p["words"].cast("int")))), "")
    chosen = (held.join(stretches, "row").join(sizes.select("row", "size"), "row")
              .withColumn("pieces", F.when(F.col("taken") < F.col("size"), words))
              .withColumn("new_text", F.when(F.col("taken") < F.col("size"), cut).otherwise(body)))
    new = {text: F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return chosen.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    rows = staged(documents(spark, root).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count("text").alias("size"),
        F.xxhash64("doc_id", "text").alias("key")), "mix-rows")
    targets, stretches = mix(rows)
    taken = stretches.groupBy("row").agg(F.sum("words").alias("taken"))
    of = targets.select(F.col("source").alias("of"), "source_size", "target")
    return (rows.join(taken, "row", "left").join(of, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
