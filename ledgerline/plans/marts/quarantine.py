"""Split the staged tables into rows that pass every declared check and a quarantine of the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.plans.marts.checks import ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS, STAGING_MODELS, UNIQUE
from ledgerline.session import remove_own, run_dir

REASON = "struct<column_name: string, check_name: string>"


def _reason(broken: Column, column: str, check: str) -> Column:
    return F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name")))


def _row_reasons(table: str) -> list[Column]:
    """Checks that a row breaks by itself."""
    return ([_reason(F.col(c).isNull(), c, "not_null") for c in NOT_NULL[table]]
            + [_reason(~F.col(c).isin(values), c, "accepted_values") for t, c, values in ACCEPTED_VALUES if t == table])


def broken_values(rows: DataFrame, table: str, kept: dict[str, DataFrame]) -> DataFrame:
    """Values on several rows, and values without a kept parent row: (column_name, check_name, value)."""
    found = [quality.check_unique(rows, c).select(F.lit(c).alias("column_name"), F.lit("unique").alias("check_name"),
                                                  "value") for c in UNIQUE[table]]
    found += [quality.check_relationship(rows, c, kept[parent], field)
              .select(F.lit(c).alias("column_name"), F.lit("relationships").alias("check_name"), "value")
              for child, c, parent, field in RELATIONSHIPS if child == table]
    return quality.union_all(found)


def with_reasons(rows: DataFrame, table: str, broken: DataFrame) -> DataFrame:
    """Each row with the array ``reasons`` of the checks it breaks.

    ``broken`` holds only bad values, each once, so no row is multiplied; Spark broadcasts it where it is small.
    """
    reasons = _row_reasons(table)
    pairs = ([(c, "unique") for c in UNIQUE[table]]
             + [(c, "relationships") for child, c, _, _ in RELATIONSHIPS if child == table])
    for column, check in pairs:
        flag, value = f"_{check}_{column}", f"_value_{check}_{column}"
        bad = (broken.where((F.col("column_name") == column) & (F.col("check_name") == check))
               .select(F.col("value").alias(value), F.lit(True).alias(flag)))
        rows = rows.join(bad, F.col(column) == F.col(value), "left").drop(value)
        reasons.append(_reason(F.col(flag), column, check))
    return (rows.withColumn("reasons", F.array_compact(F.array(*reasons)).cast(f"array<{REASON}>"))
            .drop(*[f"_{check}_{column}" for column, check in pairs]))


def quarantine(spark: SparkSession, models, kept_root: str, quarantine_root: str) -> DataFrame:
    """Write the kept rows of each staged table and, apart, the quarantined rows with their reasons.

    ``models`` gives the staged tables by name. Rows that are equal in every column count once. A row goes to
    quarantine if it breaks any declared check of the staging layer; all rows that share a value of a unique
    column go, and so do the children of a row that went. NULL breaks only the not-null checks. Both roots get one
    table per staged table, replaced by each run, so a stopped run is simply run again.

    Returns one row per record and check broken: table_name, record_id, column_name, check_name.
    """
    work = run_dir(spark, "quarantine-work")
    kept, listed = {}, []
    for table in STAGING_MODELS:  # parents come before their children
        staged = models.model(table)
        staged.distinct().write.parquet(f"{work}/{table}")
        rows = spark.read.schema(staged.schema).parquet(f"{work}/{table}")
        broken_values(rows, table, kept).write.parquet(f"{work}/{table}-broken")
        judged = with_reasons(rows, table, spark.read.parquet(f"{work}/{table}-broken"))
        passed = F.size("reasons") == 0
        judged.where(passed).drop("reasons").write.mode("overwrite").parquet(f"{kept_root}/{table}")
        judged.where(~passed).write.mode("overwrite").parquet(f"{quarantine_root}/{table}")
        kept[table] = spark.read.schema(staged.schema).parquet(f"{kept_root}/{table}")
        held = spark.read.parquet(f"{quarantine_root}/{table}")
        listed.append(held.select(F.lit(table).alias("table_name"), F.col(staged.columns[0]).alias("record_id"),
                                  F.inline("reasons")).distinct())
    remove_own(spark, work)
    return quality.union_all(listed)
