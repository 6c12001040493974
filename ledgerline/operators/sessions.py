"""Gap-based sessions (a new session starts after more than ``gap`` of silence).

Two phases keep one busy key (a hotline number) from landing whole in one
window task: sessions are first cut inside (key, day) slices, which spread a
hot key over one task per day, and the day-level partial sessions - far fewer
rows than calls - are then merged across day boundaries per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _seconds(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp")) / F.lit(1_000_000)


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, measures: dict[str, Column]) -> DataFrame:
    """One row per session: key, session_start, session_end, calls, and each measure.

    ``measures`` maps an output name to a per-row count expression (summed).
    """
    rows = df.where(F.col(ts).isNotNull()).select(
        key, F.col(ts).alias("_ts"), F.to_date(ts).alias("_day"),
        *[expr.cast("bigint").alias(name) for name, expr in measures.items()])
    by_day = Window.partitionBy(key, "_day").orderBy("_ts")
    gap = _seconds(F.col("_ts")) - _seconds(F.lag("_ts").over(by_day))
    local = (rows.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
             .withColumn("_local", F.sum("_new").over(by_day.rowsBetween(Window.unboundedPreceding, 0))))
    partial = (local.groupBy(key, "_day", "_local")
               .agg(F.min("_ts").alias("_start"), F.max("_ts").alias("_end"),
                    F.count(F.lit(1)).alias("calls"),
                    *[F.sum(name).alias(name) for name in measures]))
    by_key = Window.partitionBy(key).orderBy("_start", "_end")
    prev_end = F.lag("_end").over(by_key)
    gap2 = _seconds(F.col("_start")) - _seconds(prev_end)
    merged = (partial.withColumn("_new", F.when(prev_end.isNull() | (gap2 > gap_seconds), 1).otherwise(0))
              .withColumn("_sid", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0))))
    return (merged.groupBy(key, "_sid")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 F.sum("calls").cast("bigint").alias("calls"),
                 *[F.sum(name).cast("bigint").alias(name) for name in measures])
            .select(key, F.col("session_start").cast("timestamp_ntz").alias("session_start"),
                    F.col("session_end").cast("timestamp_ntz").alias("session_end"),
                    "calls", *measures))
