"""What each filter of a cleaning chain removes, for every order in which they could run.

A document is described by its mask: which filters it fails. From the mask follows, for
each order of the filters, at which step the document goes. A wide integer holds one field
for each step of each order (600 for five filters) and one for the document itself; the
fields of a mask's integer are 1 where the step removes the document. Adding the integers of all
documents of a part counts every step of every order at once. A field has 64 bits, more
than a table can have rows, so no field ever runs over into the next. Everything else
follows from the sums: what a filter removes as the first of an order is all that fails
it, and as the last of an order what fails nothing else.

Each task adds up its own documents and passes on three integers for a part (all documents,
those marked good, those marked toxic), so the shuffle doesn't grow with the documents.

NULL texts count as empty, a NULL part as the empty string. A document without an id
comes after all others, so it fails as a copy of any equal text that has an id; repeated rows
with one id are no copies of each other. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shipping import ship_library
from ledgerline.llm.tables import documents, staged

FIELD_BITS = 64
#: Parts whose sums a task holds before it passes them on.
MOST_PARTS = 2000
#: Parts into which the rows with one text are dealt, so that no task gets all copies.
SALTS = 64
WHITE_SPACE = r"[\x20\x09-\x0D]+"

AUDIT_COLUMNS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                 "unique_fails long, good_lost long, toxic_lost long, shapley long")


class StepCounters:
    """The integer of every mask, and the reading of their sums.

    Bit i of a mask stands for the i-th of ``filters``, each named by one letter.
    """

    def __init__(self, filters: str):
        self.filters = filters
        self.orders = ["".join(order) for order in permutations(filters)]
        self.steps = len(self.orders) * len(filters)
        self.integers = [self.integer(mask) for mask in range(1 << len(filters))]

    def integer(self, mask: int) -> int:
        total = 1 << FIELD_BITS * self.steps
        for number, order in enumerate(self.orders):
            step = next((s for s, name in enumerate(order) if mask >> self.filters.index(name) & 1), None)
            if step is not None:
                total += 1 << FIELD_BITS * (number * len(self.filters) + step)
        return total

    def to_bytes(self, total: int) -> bytes:
        return total.to_bytes((self.steps + 1) * FIELD_BITS // 8, "little")

    def unpacked(self, total: int) -> tuple[int, np.ndarray]:
        """Documents, and how many of them each step (column) of each order (row) removes."""
        fields = np.frombuffer(self.to_bytes(total), "<u8").astype(np.int64)
        return int(fields[-1]), fields[:-1].reshape(len(self.orders), len(self.filters))

    def report(self, part: str, everything: int, good: int, toxic: int) -> pa.RecordBatch:
        """One row for each step of each order."""
        count, removed = self.unpacked(everything)
        names = np.array([list(order) for order in self.orders])
        fails, alone, shapley = (np.zeros(removed.shape, np.int64) for _ in range(3))
        for name in self.filters:
            here = names == name
            fails[here] = removed[here[:, 0], 0][0]
            alone[here] = removed[here[:, -1], -1][0]
            shapley[here] = removed[here].sum()
        columns = [count - removed.cumsum(axis=1), removed, fails - removed, alone,
                   self.unpacked(good)[1], self.unpacked(toxic)[1], shapley]
        order = np.repeat(self.orders, len(self.filters))
        step = np.tile(np.arange(1, len(self.filters) + 1, dtype=np.int32), len(self.orders))
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * self.steps), pa.array(order), pa.array(step), *[pa.array(c.ravel()) for c in columns]],
            [field.split()[0] for field in AUDIT_COLUMNS.split(", ")])


def _sums(parts: dict[str, list[int]], counters: StepCounters) -> pa.RecordBatch:
    packed = [pa.array([counters.to_bytes(sums[k]) for sums in parts.values()], pa.binary()) for k in range(3)]
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.string()), *packed],
                                      ["part", "everything", "good", "toxic"])


def audit_filters(rows: DataFrame, filters: str) -> DataFrame:
    """For rows of part, mask, good and toxic: the counts of ``AUDIT_COLUMNS``.

    good_lost and toxic_lost count the marked documents that the step removes; shapley
    is what its filter removes over all orders.
    """
    ship_library()

    def add_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = StepCounters(filters)
        parts: dict[str, list[int]] = {}
        for batch in batches:
            same = pa.Table.from_batches([batch]).group_by(["part", "mask", "good", "toxic"]).aggregate([([], "count_all")])
            for row in same.to_pylist():
                sums = parts.setdefault(row["part"], [0, 0, 0])
                added = row["count_all"] * counters.integers[row["mask"]]
                for k, counted in enumerate((True, row["good"], row["toxic"])):
                    sums[k] += added if counted else 0
            if len(parts) > MOST_PARTS:
                yield _sums(parts, counters)
                parts = {}
        yield _sums(parts, counters)

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = StepCounters(filters)
        parts: dict[str, list[int]] = {}
        for batch in batches:
            for part, *packed in zip(*(column.to_pylist() for column in batch.columns)):
                sums = parts.setdefault(part, [0, 0, 0])
                for k, integer in enumerate(packed):
                    sums[k] += int.from_bytes(integer, "little")
        for part, sums in parts.items():
            yield counters.report(part, *sums)

    return (rows.select("part", "mask", "good", "toxic")
            .mapInArrow(add_documents, "part string, everything binary, good binary, toxic binary")
            .repartition("part").mapInArrow(add_sums, AUDIT_COLUMNS))


def later_copies(rows: DataFrame) -> DataFrame:
    """Add ``copy`` to a written table of id, digest and salt: whether a smaller id has the same digest."""
    parts = rows.groupBy("digest", "salt").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = (parts.groupBy("digest").agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
              .where("copies > 1 AND first IS NOT NULL").select("digest", "first"))
    known = parts.select("digest", "salt").join(firsts, "digest")
    copy = F.col("first").isNotNull() & (F.col("id").isNull() | (F.col("id") > F.col("first")))
    return (rows.join(known, ["digest", "salt"], "left")
            .withColumn("copy", F.coalesce(copy, F.lit(False))).drop("first"))


def text_failures(text: Column) -> dict[str, Column]:
    """Which of the filters on single texts fail: few words, few distinct words, capitals, markup signs."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 3 * F.length(text),
            "D": text.rlike(r"[#$%&*|]")}


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    """How five filters work together on the documents of each language.

    A removes texts under 200 words, B those with less than half of their words distinct, C
    with over 3 % capitals, D with markup signs, and E those that repeat an earlier document.
    """
    failures = text_failures(F.coalesce("text", F.lit("")))
    bits = sum((failed.cast("int") * (1 << bit) for bit, failed in enumerate(failures.values())), F.lit(0))
    texts = documents(spark, root).select(
        F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), bits.alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"),
        F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int").alias("salt"))
    labels = (spark.read.parquet(f"{root}/labels.parquet").groupBy(F.col("doc_id").alias("id"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    marked = later_copies(staged(texts, "audit-texts")).join(labels, "id", "left")
    return audit_filters(marked.select(
        "part", (F.col("mask") + F.col("copy").cast("int") * (1 << len(failures))).alias("mask"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")), "ABCDE")
