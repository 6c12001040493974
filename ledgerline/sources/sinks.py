"""Table sinks on plain Parquet: replace, keyed upsert, bounded upsert.

A keyed table is stored partitioned by a *function of its key* (a hash bucket
of the key, or the date for daily facts), in a hidden ``_part`` column. An
updated row therefore never changes partition. An upsert adds new keys as new
files. Only partitions that hold a replaced key are rewritten: their surviving rows
plus the batch are first written to a staging folder (cutting the lineage to the
target), then swapped in with dynamic partition overwrite. A large partition is
written by several tasks. Looking for replaced keys, an upsert reads only row groups whose range of
keys meets the batch's, and it merges the files of partitions that many small loads have added to.

The layout (hash buckets of the key, or a date) is stored beside the data
in ``_layout``, together with the schema in ``_schema``. A bucketed table
picks its bucket count when it is created, from the written size of the
first load (about 256 MB per bucket, 4 to 4096 buckets), so a small table
is not split into many tiny files and a large one keeps upserts local. Once its buckets hold four times
that on average, the next upsert first copies the table into more of them, in a folder ``_data_<n>`` of its own.
The copy counts from when its layout ``_layout_<n>`` is complete, so a stop in between loses nothing and readers
of the old files can finish. The old files stay, together at most a third of the table.

One writer per table at a time is assumed, as with any Parquet table. The
swap is per partition, so a failure between partitions needs the caller's
replay (the calls cursor is written last) or a full rebuild (the facts).
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.session import path_exists, remove_own, shared_dir

PART = "_part"


class SchemaChangeError(ValueError):
    """Raised before writing when a batch's columns differ from the target's."""


def _fields(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields if f.name != PART}


def schema_guard(batch: DataFrame, target_schema: StructType) -> None:
    """Refuse an incremental write when columns were added, removed or retyped.

    Column order and nullability are ignored.
    """
    have, want = _fields(batch.schema), _fields(target_schema)
    if have != want:
        added = sorted(set(have) - set(want))
        removed = sorted(set(want) - set(have))
        retyped = sorted(c for c in set(have) & set(want) if have[c] != want[c])
        raise SchemaChangeError(
            f"schema change refused: added={added} removed={removed} retyped={retyped}")


def view_publish(df: DataFrame, name: str) -> DataFrame:
    """Expose a query to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def table_replace(df: DataFrame, path: str) -> None:
    """Create or wholly replace a table from a query."""
    df.write.mode("overwrite").parquet(path)


BUCKET_TARGET_BYTES = 256 * 1024 * 1024
MIN_BUCKETS, MAX_BUCKETS = 4, 4096
#: An upsert merges the files of a partition that has so many and whose mean size is below this.
MOST_FILES, SMALL_FILE_BYTES = 32, 32 * 1024 * 1024
#: An upsert gives a table more buckets when they hold so many times their size on average.
OUTGROWN = 4
LAYOUT_DIR = "_layout"


@dataclass(frozen=True)
class Layout:
    """How a keyed table is partitioned: hash buckets of columns, or a date column."""

    kind: str
    columns: tuple
    buckets: int = 0

    def column(self) -> Column:
        if self.kind == "bucket":
            return F.format_string("b%05d", F.pmod(F.xxhash64(*[F.col(c) for c in self.columns]),
                                                   F.lit(self.buckets)))
        return F.coalesce(F.date_format(F.col(self.columns[0]), "'d'yyyy-MM-dd"), F.lit("null"))

    def sized_for(self, size_bytes: int) -> "Layout":
        """Fix the bucket count for a table of ``size_bytes`` (about 256 MB a bucket)."""
        if self.kind != "bucket" or self.buckets:
            return self
        count = min(MAX_BUCKETS, max(MIN_BUCKETS, math.ceil(size_bytes / BUCKET_TARGET_BYTES)))
        return Layout(self.kind, self.columns, count)


def bucket_of(keys: list[str], buckets: int = 0) -> Layout:
    """Hash-bucketed layout on ``keys``; 0 buckets means size it at creation."""
    return Layout("bucket", tuple(keys), buckets)


def date_part(col: str) -> Layout:
    """Layout partitioned by the date of ``col`` (NULL is its own partition)."""
    return Layout("date", (col,))


def keyed_exists(spark: SparkSession, path: str) -> bool:
    """Whether a keyed table was completely created; its layout is written last."""
    return path_exists(spark, f"{path.rstrip('/')}/{LAYOUT_DIR}/_SUCCESS")


def _copies(spark: SparkSession, path: str) -> int:
    """How often a table was copied into more buckets."""
    n = 0
    while path_exists(spark, f"{path.rstrip('/')}/{LAYOUT_DIR}_{n + 1}/_SUCCESS"):
        n += 1
    return n


def _layout_path(path: str, copy: int) -> str:
    return f"{path.rstrip('/')}/{LAYOUT_DIR}" + (f"_{copy}" if copy else "")


def _data_path(path: str, copy: int) -> str:
    return f"{path.rstrip('/')}/_data_{copy}" if copy else path.rstrip("/")


def read_layout(spark: SparkSession, path: str) -> Layout:
    row = spark.read.parquet(_layout_path(path, _copies(spark, path))).first()
    spec = json.loads(row["layout"])
    return Layout(spec["kind"], tuple(spec["columns"]), spec["buckets"])


def _write_layout(spark: SparkSession, path: str, layout: Layout, copy: int = 0) -> None:
    spec = json.dumps({"kind": layout.kind, "columns": list(layout.columns), "buckets": layout.buckets})
    (spark.createDataFrame([(spec,)], "layout string").coalesce(1).write.mode("overwrite")
     .parquet(_layout_path(path, copy)))


def _write_parts(df: DataFrame, path: str, layout: Layout) -> None:
    (df.withColumn(PART, layout.column()).hint("rebalance", PART).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(PART).parquet(path))


def _grown(spark: SparkSession, path: str) -> tuple[Layout, str]:
    """A table's layout and data folder, once it is copied into more buckets if it has outgrown its own."""
    layout, copy = read_layout(spark, path), _copies(spark, path)
    if layout.kind != "bucket":
        return layout, _data_path(path, copy)
    size = _bytes_of_parts(spark, _data_path(path, copy))
    grown = bucket_of(list(layout.columns)).sized_for(size)
    if size > OUTGROWN * layout.buckets * BUCKET_TARGET_BYTES and grown.buckets > layout.buckets:
        _write_parts(read_keyed(spark, path), _data_path(path, copy + 1), grown)
        _write_layout(spark, path, grown, copy + 1)
        return grown, _data_path(path, copy + 1)
    return layout, _data_path(path, copy)


SCHEMA_DIR = "_schema"


def _with_part(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != PART]
                      + [StructField(PART, StringType(), True)])


def table_schema(spark: SparkSession, path: str) -> StructType:
    """Declared schema of a keyed table, kept even when it holds no rows."""
    return spark.read.parquet(f"{path.rstrip('/')}/{SCHEMA_DIR}").schema


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed table without its partition column."""
    return _read_with_part(spark, path).drop(PART)


def read_parts_of(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """The partitions of a keyed table to which ``rows`` belong; the others aren't read.

    ``rows`` holds the columns by which the table is laid out.
    """
    parts = [r[0] for r in rows.select(read_layout(spark, path).column().alias(PART)).distinct().collect()]
    return _read_with_part(spark, path).where(F.col(PART).isin(parts)).drop(PART)


def _read_with_part(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_with_part(table_schema(spark, path))).parquet(_data_path(path, _copies(spark, path)))


def create_keyed(df: DataFrame, path: str, layout: Layout, summary: list[Column] | None = None):
    """Create or wholly replace a keyed table (schema and layout kept beside the data).

    The first load is written once to the shared folder and measured, so the
    bucket count follows the real size of the data, not a plan estimate.
    ``summary`` aggregates are evaluated over the loaded rows and returned.
    """
    spark = df.sparkSession
    staged, stage_path = _stage(spark, df)
    result = staged.agg(*summary).first() if summary else None
    layout = layout.sized_for(_bytes_under(spark, stage_path))
    _write_parts(staged, path, layout)
    spark.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite") \
        .parquet(f"{path.rstrip('/')}/{SCHEMA_DIR}")
    _write_layout(spark, path, layout)
    remove_own(spark, stage_path)
    return result


def _bytes_under(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def _bytes_of_parts(spark: SparkSession, path: str) -> int:
    """Size of a table's own partitions, without the folders of its later copies."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{PART}=*")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(int(fs.getContentSummary(part.getPath()).getLength()) for part in fs.globStatus(hpath) or [])


def _stage(spark: SparkSession, df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder under the shared folder and read it back."""
    path = f"{shared_dir(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def keyed_upsert(spark: SparkSession, batch: DataFrame, path: str, keys: list[str],
                 layout: Layout, match: Column | None = None, null_safe: bool = False,
                 summary: list[Column] | None = None, gone: DataFrame | None = None):
    """Delete target rows whose key is in ``batch`` (and ``match``), then insert ``batch``.

    Rows with a key in ``gone``, a table of the key columns, are deleted too.

    Creates the target when absent. Replaying the same batch changes nothing.
    ``layout`` must partition by key columns only; an existing table keeps
    its own, with more buckets once it has outgrown them. A NULL key matches
    nothing, as in SQL's ``IN``, unless ``null_safe`` (NULL is then a key value).
    ``summary`` aggregates are evaluated over the batch rows and returned.
    """
    if not keyed_exists(spark, path):
        return create_keyed(batch, path, layout, summary)
    schema_guard(batch, table_schema(spark, path))
    own, data = _grown(spark, path)
    part = own.column()
    target = _read_with_part(spark, path)
    cols = target.columns
    staged_batch, batch_path = _stage(spark, batch.withColumn(PART, part))
    result = staged_batch.agg(*summary).first() if summary else None
    hit_keys = keys + [PART]
    replaced_keys = staged_batch.select(*hit_keys)
    if gone is not None:
        replaced_keys = replaced_keys.unionByName(gone.withColumn(PART, part).select(*hit_keys))
    hits = (replaced_keys.distinct()
            .select(*[F.col(k).alias(f"_hit_{i}") for i, k in enumerate(hit_keys)])
            .withColumn("_hit", F.lit(True)))
    cond = None
    for i, k in enumerate(hit_keys):
        c = F.col(k).eqNullSafe(F.col(f"_hit_{i}")) if null_safe else F.col(k) == F.col(f"_hit_{i}")
        cond = c if cond is None else cond & c
    touched = [r[0] for r in replaced_keys.select(PART).distinct().collect()]
    in_touched = target.where(F.col(PART).isin(touched) & _within_bounds(replaced_keys, keys))
    held = {r[0] for r in in_touched.join(hits, cond).select(PART).distinct().collect()}
    # partitions that many loads have added small files to are written anew, too
    held = sorted(held | {part for part in touched if _scattered(spark, f"{data}/{PART}={part}")})
    doomed = F.coalesce(F.col("_hit"), F.lit(False))
    if match is not None:
        doomed = doomed & F.coalesce(match, F.lit(False))
    # partitions without any of the keys only gain files; a replay then finds the keys and replaces them
    (staged_batch.where(~F.col(PART).isin(held)).select(*cols).hint("rebalance", PART)
     .write.mode("append").partitionBy(PART).parquet(data))
    new_path = None
    if held:
        survivors = target.where(F.col(PART).isin(held)).join(hits, cond, "left").where(~doomed).select(*cols)
        replaced = staged_batch.where(F.col(PART).isin(held)).select(*cols)
        staged, new_path = _stage(spark, survivors.unionByName(replaced))
        (staged.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(data))
    remove_own(spark, batch_path)
    if new_path:
        remove_own(spark, new_path)
    return result


def _within_bounds(rows: DataFrame, keys: list[str]) -> Column:
    """Keys from the least to the greatest of ``rows``, as literals that reach the scan.

    Loads mostly bring new, higher ids, so Parquet's statistics rule out the files of earlier loads.
    """
    ends = rows.agg(*[f(k).cast("string").alias(f"{f.__name__} {k}") for k in keys for f in (F.min, F.max)]).first()
    bounds = F.lit(True)
    for key in keys:
        low, high = (F.lit(ends[f"{end} {key}"]).cast(rows.schema[key].dataType) for end in ("min", "max"))
        bounds = bounds & (F.col(key).isNull() | ((F.col(key) >= low) & (F.col(key) <= high)))
    return bounds


def _scattered(spark: SparkSession, path: str) -> bool:
    """Whether a partition has many files that are small on average."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    held = fs.getContentSummary(hpath)
    return held.getFileCount() >= MOST_FILES and held.getLength() < held.getFileCount() * SMALL_FILE_BYTES


def bounded_upsert(spark: SparkSession, batch: DataFrame, path: str, keys: list[str],
                   layout: Layout, predicate: Column) -> None:
    """As keyed_upsert, but only rows matching a key *and* ``predicate`` are replaced.

    Target rows outside the predicate survive even when their key matches.
    """
    keyed_upsert(spark, batch, path, keys, layout, match=predicate)
