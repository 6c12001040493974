"""Loading of raw exports: the files as they arrive become typed tables that every job reads.

Tweets arrive as one JSON object a line, the marketplace tables as CSV with a header.
``<files>/<name>.json`` or ``<files>/<name>.csv`` is a file or a folder of files, and becomes
``<tables>/<name>.parquet``, so ``tables`` can be the ``root`` of any job.

Every record and declared field is kept. A record that can't be read, or a header that names
other columns, fails the load. All files are read before the first table is replaced, so
a failed load leaves the earlier tables as they were. CSV can't tell an empty text from a missing
value; both become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from ledgerline.session import remove_own, run_dir
from ledgerline.sources.connectors import csv_scan, json_scan
from ledgerline.sources.sinks import table_replace
from ledgerline.sources.tables import MARTS_RAW, RAW_SCHEMAS, read_table, table_path

#: Each table with the reader of its files.
ARRIVING = {"raw_tweets": ("json", json_scan), **{name: ("csv", csv_scan) for name in MARTS_RAW}}


def read_raw_file(spark: SparkSession, files: str, name: str) -> DataFrame:
    """The records of one export, typed but not stored."""
    kind, scan = ARRIVING[name]
    return scan(spark, f"{files.rstrip('/')}/{name}.{kind}", RAW_SCHEMAS[name])


def load_raw_files(spark: SparkSession, files: str, tables: str, names=tuple(ARRIVING)) -> dict[str, DataFrame]:
    """Replace the tables ``names`` under ``tables`` by the exports under ``files``; returns the new tables."""
    held = run_dir(spark, "raw-files")
    for name in names:
        read_raw_file(spark, files, name).write.parquet(table_path(held, name))
    for name in names:
        table_replace(read_table(spark, held, name), table_path(tables, name))
    remove_own(spark, held)
    return {name: read_table(spark, tables, name) for name in names}


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of a table: records, filled values and, but for nested columns, distinct values."""
    flat = {f.name: isinstance(f.dataType, AtomicType) for f in table.schema}
    counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"filled {c}") for c in flat],
                       *[F.count_distinct(c).alias(f"distinct {c}") for c, atomic in flat.items() if atomic])
    columns = [F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.col(f"filled {c}").alias("filled"),
                        (F.col(f"distinct {c}") if atomic else F.lit(None).cast("bigint")).alias("distinct_values"))
               for c, atomic in flat.items()]
    return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)))
