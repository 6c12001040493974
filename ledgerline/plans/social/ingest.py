"""Load a raw tweet capture and write the flat ``tweets`` and ``tweet_hashtags`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.social.tweets import hashtags_explode, tweets_flatten
from ledgerline.sources import sinks
from ledgerline.sources.connectors import json_scan


def read_capture(spark: SparkSession, input_path: str, input_format: str = "parquet",
                 schema=None) -> DataFrame:
    """Read every raw record with its full nested schema (nothing dropped)."""
    if input_format == "json":
        return json_scan(spark, input_path, schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(input_path)


def social_ingest(spark: SparkSession, input_path: str, output_path: str,
                  input_format: str = "parquet", schema=None) -> DataFrame:
    """Write ``tweets`` and ``tweet_hashtags`` under ``output_path`` and count them.

    Each table wholly replaces any earlier version; counts are taken from the
    written tables, so they describe what a reader will see.
    """
    raw = read_capture(spark, input_path, input_format, schema)
    out = output_path.rstrip("/")
    sinks.table_replace(tweets_flatten(raw), f"{out}/tweets")
    sinks.table_replace(hashtags_explode(raw), f"{out}/tweet_hashtags")
    return table_row_counts({name: spark.read.parquet(f"{out}/{name}") for name in ("tweets", "tweet_hashtags")})


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``table_name, rows`` row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
