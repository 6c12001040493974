"""Which keys of a stored table differ from what it should hold, compared by digests of their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digest(columns: list[str], seed: int) -> Column:
    # a hash passes over NULLs, so which columns are NULL is hashed too
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")


def differing_keys(before: DataFrame, after: DataFrame, key: str, measure: str) -> DataFrame:
    """Keys whose rows differ in any column or in number, in any order and with NULL equal to NULL.

    Returns key, change ('missing' before, 'gone' after, or 'edited'), rows_before, rows_after and
    ``measure``'s sum after minus before. Rows of both sides count against each other in one
    aggregate, so a key with many rows is summed before the shuffle and no rows are joined.
    """
    columns = sorted(after.columns)
    sides = [df.select(F.col(key), F.lit(sign).alias("_sign"), F.col(measure).alias("_measure"),
                       *[_digest(columns, seed).alias(f"_digest{seed}") for seed in (1, 2)])
             for df, sign in ((before, -1), (after, 1))]
    signed = lambda c: F.coalesce(F.sum(F.when(F.col("_sign") > 0, F.col(c)).otherwise(-F.col(c))), F.lit(0))
    compared = sides[0].unionByName(sides[1]).groupBy(key).agg(
        F.count_if(F.col("_sign") < 0).alias("rows_before"), F.count_if(F.col("_sign") > 0).alias("rows_after"),
        signed("_measure").alias(measure), signed("_digest1").alias("_a"), signed("_digest2").alias("_b"))
    change = (F.when(F.col("rows_before") == 0, "missing").when(F.col("rows_after") == 0, "gone").otherwise("edited"))
    return (compared.where("rows_before != rows_after OR _a != 0 OR _b != 0")
            .select(key, change.alias("change"), "rows_before", "rows_after", measure))
