"""External sources: NDJSON, headed CSV and JDBC tables.

* ``json_scan`` infers nested types from every record (``samplingRatio=1``)
  so rare fields survive, unless an explicit schema is given (which skips the
  inference pass - the right choice at scale).
* ``csv_scan`` reads headed CSV with any line endings, quoted commas and line breaks,
  and ``True``/``False`` booleans; pass a schema to avoid inference. With a schema, a file
  whose header names other columns is refused. A quoted line break means that a file can't
  be split, so one task reads each file: export large tables as many files. Line breaks inside
  quotes are kept as they are, except that files with CRLF endings give them as line feeds.
* ``jdbc_scan`` reads chosen columns of a table; with ``partition_column``
  and bounds it splits the read into parallel range queries.
* ``jdbc_incremental_scan`` adds a strictly-greater cursor predicate, which
  Spark pushes into the database query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def json_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", 1.0)
    return reader.json(path)


def csv_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("mode", "FAILFAST").option("maxCharsPerColumn", -1)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = (reader.schema(schema).option("enforceSchema", False) if schema is not None
              else reader.option("inferSchema", True))
    return reader.csv(path)


def jdbc_scan(spark: SparkSession, url: str, table: str, columns=None, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", True))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    df = reader.load()
    return df.select(*columns) if columns else df


def jdbc_incremental_scan(spark: SparkSession, url: str, table: str, column: str, cursor,
                          columns=None, properties: dict | None = None, **partitioning) -> DataFrame:
    """Rows whose ``column`` is strictly after ``cursor``; no upper bound.

    ``partitioning`` (partition_column, its bounds, num_partitions) reads over
    several connections, as in ``jdbc_scan``.
    """
    df = jdbc_scan(spark, url, table, columns, properties, **partitioning)
    return df.where(F.col(column) > F.lit(cursor).cast("timestamp_ntz"))
