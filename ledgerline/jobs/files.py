"""The job that turns raw export files into the tables that all other jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import apply_runtime_settings
from ledgerline.sources import raw_files


def raw_files_load(spark: SparkSession, files: str, tables: str) -> DataFrame:
    """Load every export under ``files`` into typed tables under ``tables`` and profile their columns."""
    apply_runtime_settings(spark)
    loaded = raw_files.load_raw_files(spark, files, tables)
    return reduce(DataFrame.unionByName, (raw_files.column_profile(table, name) for name, table in loaded.items()))
