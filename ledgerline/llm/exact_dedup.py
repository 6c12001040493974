"""Exact deduplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of the
normalised text (all white space deleted). A new batch is reduced to one row
per digest, matched with the index by a sort-merge anti-join that moves only
the batch, and the digests not seen before are appended.

Of equal texts in one batch, the row with the most code points stays, then the
one with the smallest id (NULL last). A text that an earlier batch brought keeps
that batch's row. NULL texts count as empty, and empty texts equal each other.
Of exactly repeated rows one stays.

A load that stopped can be run again under its ``batch`` name: digests that it had
already brought to the index are its own, so it gives the same verdicts as a load without a stop.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import WHITE_SPACE, chosen_rows, documents, numbered, staged
from ledgerline.session import run_dir

#: Parts into which the rows of one digest are dealt, so that no task gets all copies of a text.
SALTS = 64


class DigestIndex:
    """Digests of all texts seen so far, in a folder that outlives the session.

    ``buckets`` belongs to the stored files: open an index with the number it was
    made with. Choose it for the size the index is to reach; about 3 million
    texts take 200 MB.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:40]}"
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table}
            (digest BINARY, keep_id BIGINT, keep_batch STRING)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
            LOCATION '{path}'""")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, winners: DataFrame) -> None:
        """Add the rows whose digest is new, one file for each bucket."""
        self.spark.catalog.refreshTable(self.table)
        new = winners.join(self.read().select("digest"), "digest", "left_anti")
        (new.select("digest", "keep_id", "keep_batch").repartition(self.buckets, "digest")
         .sortWithinPartitions("digest").write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)


def text_digest(text: str):
    """SHA-256 of the text without white space, as bytes."""
    bare = F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")
    return F.unhex(F.sha2(bare.cast("binary"), 256))


def dedup_batch(docs: DataFrame, index: DigestIndex, ident: str = "doc_id", text: str = "text",
                row: str | None = None, batch: str | None = None) -> DataFrame:
    """Judge every row of a batch and append its new texts to the index.

    ``batch`` names the load, for a rerun after a stop; by default every call is a new one.

    Returns ident, keep_id, group_size (rows of this batch with the text), kept and
    digest; with ``row``, also that column, a number unique to each row.
    """
    row_number = F.col(row) if row else F.monotonically_increasing_id()
    rows = staged(docs.select(
        F.col(ident).alias("id"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
        text_digest(text).alias("digest"), row_number.alias("row"))
        .withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")), "digests")
    batch = batch or uuid.uuid4().hex
    best = F.struct(-F.col("chars"), F.col("id").isNull(), "id", "row")
    parts = rows.groupBy("digest", "salt").agg(F.count(F.lit(1)).alias("copies"), F.min(best).alias("best"))
    groups = staged(parts.groupBy("digest").agg(F.sum("copies").alias("group_size"), F.min("best").alias("best"))
                    .select("digest", "group_size", F.col("best.id").alias("keep_id"),
                            F.col("best.row").alias("best_row"), F.lit(batch).alias("keep_batch")), "digest-groups")
    index.append(groups)
    verdicts = groups.select("digest", "group_size", "best_row").join(index.read(), "digest")
    # a text with very many copies reaches its rows through one row for each part
    by_part = parts.select("digest", "salt").join(verdicts, "digest")
    judged = rows.join(by_part, ["digest", "salt"])
    return judged.select(
        F.col("id").alias(ident), "keep_id", "group_size",
        ((F.col("row") == F.col("best_row")) & (F.col("keep_batch") == batch)).alias("kept"), "digest",
        *([F.col("row").alias(row)] if row else []))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared folder, with as many buckets as the session has shuffle partitions."""
    return DigestIndex(spark, run_dir(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def unique_documents(docs: DataFrame, index: DigestIndex, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows whose text is new to the index, one for each text, with the columns of ``docs``."""
    held = numbered(docs, "dedup-documents")
    batch = held.select(F.col(f"doc.`{ident}`").alias("id"), F.col(f"doc.`{text}`").alias("text"), "row")
    return chosen_rows(held, dedup_batch(batch, index, "id", "text", row="row").where("kept"))


def dedup_documents(spark: SparkSession, root: str, base: str | None = None, buckets: int = 256,
                    batch: str | None = None) -> DataFrame:
    """Which row of each group of equal texts stays, for every document.

    A run with the ``base`` folder of earlier ones also drops the texts that they
    brought; it must name the same number of ``buckets``. Give each load a ``batch`` name, such as its
    date, so that it can be repeated.
    """
    index = DigestIndex(spark, f"{base}/digests", buckets) if base else new_index(spark)
    return dedup_batch(documents(spark, root), index, batch=batch).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
