"""How many intervals overlap: a sweep over their starts and ends instead of a join of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interval_load(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Per key: intervals, the most under way at once (peak, and peak_at, its first moment) and busy_min.

    An interval holds its start but not its end, so one that ends as another starts doesn't
    overlap it. ``end`` must be later than ``start``. Starts and ends at one moment are added up before
    the sweep, which then has one row for each key and moment; choose keys (a courier's day) whose
    intervals fit one task.
    """
    change = lambda at, step: F.struct(F.col(at).alias("_at"), F.lit(step).alias("_step"))
    moments = (rows.select(*keys, F.inline(F.array(change(start, 1), change(end, -1))))
        .groupBy(*keys, "_at").agg(F.sum("_step").alias("_change"), F.count_if(F.col("_step") > 0).alias("_starts")))
    order = Window.partitionBy(*keys).orderBy("_at")
    swept = moments.select(*keys, "_at", "_starts", F.sum("_change").over(order).alias("_active"),
                           F.lead("_at").over(order).alias("_until"))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return swept.groupBy(*keys).agg(
        F.sum("_starts").cast("bigint").alias("intervals"), F.max("_active").cast("bigint").alias("peak"),
        F.min_by("_at", F.struct(-F.col("_active"), "_at")).alias("peak_at"),
        (F.sum(F.when(F.col("_active") > 0, micros("_until") - micros("_at"))) / 60e6).alias("busy_min"))
