"""Reading documents, writing intermediate tables, and running totals over hot groups."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import remove_own, run_dir

#: Characters that separate words: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Java pattern of one word.
WORD = r"[^\x20\x09-\x0D]+"


#: More rows than a file has.
ROWS_IN_FILE = 1 << 36


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


_records: list[list[str]] = []


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """The folders of all tables that ``staged`` writes meanwhile."""
    made: list[str] = []
    _records.append(made)
    try:
        yield made
    finally:
        _records.remove(made)


def remove_tables(spark: SparkSession, made: list[str]) -> None:
    """Delete recorded tables that nothing will read again, and let Spark drop the shuffles behind them."""
    for path in made:
        remove_own(spark, path)
    made.clear()
    gc.collect()
    spark.sparkContext._jvm.System.gc()  # shuffle files go when their plans are collected


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    Later steps then neither recompute it nor depend on an executor that held it.
    """
    path = run_dir(df.sparkSession, label)
    for made in _records:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_total(df: DataFrame, group: str, size: Column | int, order: list[str],
                       name: str, cells: int = 4096, cell: list[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before this one in its group.

    The order within a group is pseudorandom but repeatable. Each group is cut
    into ``cells`` by a hash of the ``cell`` columns (by default those of ``order``), so that a
    group with most of the rows is summed by many tasks. ``group`` must not be NULL.
    """
    size = F.lit(size) if isinstance(size, int) else size
    rows = (df.withColumn("_size", size.cast("long"))
            .withColumn("_cell", F.pmod(F.xxhash64(*(cell or order)), F.lit(cells)).cast("int")))
    cell_starts = (rows.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_in"))
                   .agg(F.sum("_size").alias("_total"))
                   .withColumn("_base", F.coalesce(F.sum("_total").over(
                       Window.partitionBy("_group").orderBy("_in")
                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                   .drop("_total"))
    within = (Window.partitionBy(group, "_cell").orderBy(*order, "_size")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(cell_starts, (F.col(group) == F.col("_group")) & (F.col("_cell") == F.col("_in")))
            .withColumn(name, F.col("_base") + F.coalesce(F.sum("_size").over(within), F.lit(0)))
            .drop("_size", "_cell", "_group", "_in", "_base"))


def numbered(docs: DataFrame, label: str) -> DataFrame:
    """``docs`` with all columns in ``doc``, and ``row``, a number that stays with the row.

    It is made of the row's file and its place there, so tables read from Parquet files aren't
    copied; others are written first.
    """
    packed = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
    try:
        if "_metadata" in docs.columns:
            raise AnalysisException("a column hides the files' own data")
        placed = docs.select(packed, *place)
    except AnalysisException:
        placed = staged(docs.select(packed), label).select("doc", *place)
    files = staged(placed.select("file").distinct().withColumn("number", F.row_number().over(Window.orderBy("file"))),
                   f"{label}-files")
    return placed.join(files, "file").select("doc", (F.col("number") * ROWS_IN_FILE + F.col("place")).alias("row"))


def chosen_rows(held: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents of ``numbered`` whose ``row`` is in ``rows``, with their own columns."""
    return held.join(rows.select("row"), "row", "left_semi").select("doc.*")
