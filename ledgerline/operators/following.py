"""Forward as-of lookup: the next event of the same key after a row, without a range join.

A range join pairs every row with all later events of its key. Here a window finds the next event
within the same day, so a busy key is spread over one task for each day; where a day
has none left, the first event of the nearest later day follows from a table of one row for each key and
day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next_event(rows: DataFrame, key: str, ts: str, event: Column, wanted: Column, name: str = "next") -> DataFrame:
    """The ``wanted`` rows with ``name``: the smallest ``event`` of the key strictly after ``ts``.

    ``event`` is NULL for rows that are none, or a struct whose first field is ``ts``; further
    fields break ties. A NULL key or time has no next event.
    """
    placed = rows.withColumns({"_event": event, "_day": F.to_date(ts), "_at": F.unix_micros(F.col(ts).cast("timestamp"))})
    later_today = (Window.partitionBy(key, "_day").orderBy(F.desc("_at"))
                   .rangeBetween(Window.unboundedPreceding, -1))
    later_days = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (placed.where(F.col(key).isNotNull() & F.col("_day").isNotNull())
              .groupBy(key, "_day").agg(F.min("_event").alias("_first"))
              .select(key, "_day", F.last("_first", ignorenulls=True).over(later_days).alias("_later")))
    known = F.col(key).isNotNull() & F.col(ts).isNotNull()
    return (placed.withColumn("_today", F.min("_event").over(later_today)).where(wanted)
            .join(firsts, [key, "_day"], "left")
            .withColumn(name, F.when(known, F.coalesce("_today", "_later")))
            .drop("_event", "_day", "_at", "_today", "_later"))
