"""Profiles of daily loads that merge into the profile of any period.

A load is read once. What is kept of each of its columns are two counts and two sketches, one of
distinct values and one of their order. Sketches merge in any order within their error
bounds, so a period is profiled from a few small rows for each day, however many rows the days had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import sinks

#: Sizes of the sketches: errors of about 0.8 % of the distinct values and 0.3 % of the ranks.
DISTINCT_BITS = 14
RANK_SIZE = 1000


def load_profiles(rows: DataFrame, ts: str, columns: list[str], ranked: str) -> DataFrame:
    """One row per date of ``ts`` and column: rows, null_rows and sketches; ``ranked`` has one of its order, too."""
    measures = []
    for c in columns:
        measures += [F.count_if(F.col(c).isNull()).alias(f"nulls {c}"),
                     F.hll_sketch_agg(F.col(c).cast("string"), F.lit(DISTINCT_BITS)).alias(f"distinct {c}")]
    by_day = rows.where(F.col(ts).isNotNull()).groupBy(F.to_date(ts).alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_double(F.col(ranked).cast("double"), F.lit(RANK_SIZE)).alias("order"),
        *measures)
    profiles = [F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.col(f"nulls {c}").alias("null_rows"),
                         F.col(f"distinct {c}").alias("distinct_sketch"),
                         (F.col("order") if c == ranked else F.lit(None).cast("binary")).alias("order_sketch"))
                for c in columns]
    return by_day.select("load_date", F.inline(F.array(*profiles)))


def store_profiles(spark: SparkSession, profiles: DataFrame, path: str) -> None:
    """Keep the profiles in a lasting table; a day that is loaded again replaces its own."""
    sinks.keyed_upsert(spark, profiles, path, ["load_date", "column_name"], sinks.date_part("load_date"))


def merged_profiles(profiles: DataFrame, period: list[str]) -> DataFrame:
    """Per column and ``period``: rows, null_rows, approx_distinct and approx_median of all its loads."""
    merged = profiles.groupBy("column_name", *period).agg(
        F.sum("rows").alias("rows"), F.sum("null_rows").alias("null_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).cast("double").alias("approx_distinct"),
        F.kll_merge_agg_double(F.when(F.col("rows") > F.col("null_rows"), F.col("order_sketch"))).alias("order"),
        F.sum(F.when(F.col("order_sketch").isNotNull(), F.col("rows") - F.col("null_rows"))).alias("ranked"))
    median = F.when(F.col("ranked") > 0, F.kll_sketch_get_quantile_double("order", F.lit(0.5)))
    return merged.select("column_name", *period, "rows", "null_rows", "approx_distinct", median.alias("approx_median"))


def period_profile(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Profile of all loads from ``first`` to ``last``, from the stored profiles alone."""
    held = sinks.read_keyed(spark, path)
    return merged_profiles(held.where(F.col("load_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))), [])


def trailing_profiles(spark: SparkSession, path: str, days: int) -> DataFrame:
    """For every date with a load: the profile of the ``days`` calendar days that end on it."""
    held = sinks.read_keyed(spark, path)
    ends = held.select(F.col("load_date").alias("period_end")).distinct()
    reached = held.withColumn("period_end", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(days - 1)), lambda later: F.date_add("load_date", later))))
    return merged_profiles(reached.join(ends, "period_end", "left_semi"), ["period_end"])
