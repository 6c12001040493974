"""Global rank counts without a single-partition window.

``count_below`` gives, for every row, how many rows hold a strictly smaller
value. A global ``rank()`` window would sort the whole table in one task;
here distinct values are counted (partial aggregation), range-partitioned so
equal values share a partition, prefix-summed inside each partition, and
shifted by the totals of the partitions before it. Only one row per
partition (a proven bound: the partition count) is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_dir


def count_below(df: DataFrame, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name`` = number of rows whose ``value`` is strictly smaller.

    NULL values get NULL.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
              .repartitionByRange(n_parts, value)
              .withColumn("_pid", F.spark_partition_id()))
    # ranks and offsets must see the same partitions, so both read one stored copy
    shared_dir(spark)
    counts = counts.checkpoint(eager=True)
    local = Window.partitionBy("_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    with_local = counts.withColumn("_local", F.coalesce(F.sum("_c").over(local), F.lit(0)))
    totals = counts.groupBy("_pid").agg(F.sum("_c").alias("_t"))
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_pid", "_offset")
    below = (with_local.join(F.broadcast(offsets), "_pid")
             .select(value, (F.col("_offset") + F.col("_local")).cast("bigint").alias(name)))
    return df.join(below, value, "left")
