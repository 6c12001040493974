"""Data-quality profiles and checks that work on any table.

Profiles return one summary row computed in a single aggregate (one scan,
partial aggregation per task). Checks return violations and pass when empty;
``*_count`` variants return the number of violations as a one-row frame so
many checks can be combined into one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "column_name", "value", "occurrences"]


def null_profile(df: DataFrame, columns=None, names: dict | None = None) -> DataFrame:
    """``total_rows`` and one ``null_<column>`` count per column, in one pass."""
    columns = list(columns or df.columns)
    names = names or {}
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count_if(F.col(c).isNull()).cast("bigint").alias(names.get(c, f"null_{c}"))
                    for c in columns])


def duplicate_key_profile(df: DataFrame, key: str, unique_name: str = "unique_keys",
                          duplicate_name: str = "duplicate_rows") -> DataFrame:
    """Total rows, distinct non-NULL keys and the excess (NULL keys count as excess)."""
    return (df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias(unique_name))
            .withColumn(duplicate_name, F.col("total_rows") - F.col(unique_name)))


def duplicate_pair_profile(df: DataFrame, a: str, b: str, separator: str = "|",
                           unique_name: str = "unique_pairs",
                           duplicate_name: str = "duplicate_pairs") -> DataFrame:
    """As duplicate_key_profile over ``a || separator || b`` (NULL if a part is NULL)."""
    pair = F.concat(F.col(a), F.lit(separator), F.col(b))
    return (df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(pair).alias(unique_name))
            .withColumn(duplicate_name, F.col("total_rows") - F.col(unique_name)))


def negative_value_profile(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Rows below zero per column; ``columns`` maps output name to column."""
    return df.agg(*[F.count_if(F.col(c) < 0).cast("bigint").alias(name) for name, c in columns.items()])


def date_range_profile(df: DataFrame, column: str, expected) -> DataFrame:
    """Earliest and latest non-NULL date and rows dated off ``expected``."""
    c = F.col(column)
    return df.agg(F.min(c).alias("earliest_date"), F.max(c).alias("latest_date"),
                  F.count_if(c.isNotNull() & (c != F.lit(expected).cast("date")))
                  .cast("bigint").alias("out_of_range_dates"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.col(column).cast("string").alias("value"), "occurrences"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside ``values``, with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.col(column).cast("string").alias("value"), "occurrences"))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values with no parent row, with their child row counts.

    Child values are counted per value first, so the anti join moves one row
    per distinct value; both sides shuffle on the value.
    """
    values = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("occurrences")))
    parents = parent.select(F.col(field).alias("value")).where(F.col("value").isNotNull()).distinct()
    return (values.join(parents, "value", "left_anti")
            .select(F.col("value").cast("string").alias("value"), "occurrences"))


def labelled(df: DataFrame, table_name: str, column_name: str) -> DataFrame:
    """Prefix a value/occurrences frame with its table and column."""
    return df.select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"),
                     "value", "occurrences")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts_long(df: DataFrame, table_name: str, columns) -> DataFrame:
    """One (table_name, column_name, null_rows) row per column from a single scan."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.select(F.lit(table_name).alias("table_name"),
                       F.expr(f"stack({len(columns)}, {stack}) AS (column_name, null_rows)"))
