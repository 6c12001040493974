"""Incremental refresh of the fact tables.

Two late-data policies:

* cursor facts (orders, deliveries, order lines) load only rows past the
  greatest value already in the target and upsert them by key. Rows arriving
  late, with a NULL cursor value, or edited without moving the cursor are
  missed until a full rebuild (``full_refresh=True``).
* lookback facts (daily revenue, restaurant daily) recompute every date on or
  after ``as_of - days`` and replace only rows matching both key and window.
  On an incremental run the running total restarts at the lookback edge
  unless ``carry_forward`` adds the frozen days' revenue.

The cursor is kept in a one-row ``_cursor`` table beside each cursor fact
(updated from the loaded batch alone, after the data is written) and resolved
to a literal before the batch is planned, so the batch scan gets a pushed-down filter and never reads a
target that is being rewritten. ``as_of`` is always a parameter, never the
wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.differences import differing_keys
from ledgerline.plans.marts import facts
from ledgerline.plans.marts.staging import stg_order_items
from ledgerline.session import path_exists, shared_dir
from ledgerline.sources import sinks

EPOCH_CURSOR = dt.datetime(1900, 1, 1)
DEFAULT_BUCKETS = 0  # sized from the first load


CURSOR_DIR = "_cursor"


def _cursor(spark: SparkSession, path: str, expr, default):
    """The greatest cursor value loaded so far.

    Read from the one-row ``_cursor`` table kept beside the data, so a run
    does not scan the whole target; a table without one is scanned once.
    """
    state = f"{path.rstrip('/')}/{CURSOR_DIR}"
    if path_exists(spark, state):
        value = spark.read.parquet(state).first()["value"]
    else:
        value = sinks.read_keyed(spark, path).agg(F.max(expr)).first()[0]
    return default if value is None else value


def _record_cursor(spark: SparkSession, path: str, value, dtype: str, previous=None) -> None:
    """Store the new greatest value; written after the data, so a failure in
    between leaves it low and the next run simply upserts some rows again."""
    if previous is not None and (value is None or previous > value):
        value = previous
    spark.createDataFrame([(value,)], f"value {dtype}").coalesce(1).write.mode("overwrite") \
        .parquet(f"{path.rstrip('/')}/{CURSOR_DIR}")


def _rebuild(df: DataFrame, path: str, part, cursor_expr=None, dtype: str | None = None) -> None:
    summary = [F.max(cursor_expr).alias("value")] if cursor_expr is not None else None
    row = sinks.create_keyed(df, path, part, summary)
    if row is not None:
        _record_cursor(spark=df.sparkSession, path=path, value=row["value"], dtype=dtype)


def _load(spark: SparkSession, batch: DataFrame, path: str, keys, part, cursor_expr, dtype, previous):
    row = sinks.keyed_upsert(spark, batch, path, keys, part,
                             summary=[F.max(cursor_expr).alias("value")])
    _record_cursor(spark, path, row["value"], dtype, previous)


def fct_orders_incremental(spark: SparkSession, orders: DataFrame, items: DataFrame,
                           deliveries: DataFrame, path: str, full_refresh: bool = False,
                           buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Load staged orders newer than the target's latest ``ordered_at``; upsert by order id.

    Lines and deliveries are semi-joined to the new orders before the
    per-order aggregate, so an incremental run reads all lines once but
    aggregates only the new orders' lines.
    """
    part = sinks.bucket_of(["order_id"], buckets)
    if full_refresh or not sinks.keyed_exists(spark, path):
        _rebuild(facts.fct_orders(orders, items, deliveries), path, part,
                 F.col("ordered_at"), "timestamp_ntz")
        return sinks.read_keyed(spark, path)
    cursor = _cursor(spark, path, F.col("ordered_at"), EPOCH_CURSOR)
    new_orders = orders.where(F.col("ordered_at") > F.lit(cursor).cast("timestamp_ntz"))
    new_ids = new_orders.select("order_id").distinct()
    batch = facts.fct_orders(new_orders,
                             items.join(new_ids, "order_id", "left_semi"),
                             deliveries.join(new_ids, "order_id", "left_semi"))
    _load(spark, batch, path, ["order_id"], part, F.col("ordered_at"), "timestamp_ntz", cursor)
    return sinks.read_keyed(spark, path)


def fct_orders_repair(spark: SparkSession, orders: DataFrame, items: DataFrame, deliveries: DataFrame,
                      path: str) -> DataFrame:
    """Make the order fact equal to a full build by rewriting only the orders that differ.

    Finds what the cursor can't: late orders, orders without a time, edits of old orders and orders that no
    longer exist. Returns the orders that differed, with revenue_change_usd. A run that stops
    midway leaves some orders differing, which the next run finds and mends.
    """
    target = sinks.read_keyed(spark, path)
    shared_dir(spark)
    changes = (differing_keys(target, facts.fct_orders(orders, items, deliveries), "order_id", "total_amount_usd")
               .withColumn("total_amount_usd", F.col("total_amount_usd").cast("decimal(20,2)"))
               .withColumnRenamed("total_amount_usd", "revenue_change_usd").checkpoint(eager=True))
    if changes.isEmpty():
        return changes
    ids = changes.select("order_id")
    only = lambda df: df.join(ids, "order_id", "left_semi")
    sinks.keyed_upsert(spark, facts.fct_orders(only(orders), only(items), only(deliveries)), path, ["order_id"],
                       sinks.bucket_of(["order_id"]), gone=ids)
    return changes


def fct_deliveries_incremental(spark: SparkSession, deliveries: DataFrame, path: str,
                               full_refresh: bool = False,
                               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Load deliveries completed after the target's latest ``delivered_at``."""
    part = sinks.bucket_of(["delivery_id"], buckets)
    if full_refresh or not sinks.keyed_exists(spark, path):
        _rebuild(facts.fct_deliveries(deliveries), path, part, F.col("delivered_at"), "timestamp_ntz")
        return sinks.read_keyed(spark, path)
    cursor = _cursor(spark, path, F.col("delivered_at"), EPOCH_CURSOR)
    batch = facts.fct_deliveries(
        deliveries.where(F.col("delivered_at") > F.lit(cursor).cast("timestamp_ntz")))
    _load(spark, batch, path, ["delivery_id"], part, F.col("delivered_at"), "timestamp_ntz", cursor)
    return sinks.read_keyed(spark, path)


def order_items_after(raw_items: DataFrame, cursor: int) -> DataFrame:
    """Staged lines with a larger id; filtered before staging, so the scan can skip row groups."""
    return stg_order_items(raw_items.where(F.col("order_item_id") > F.lit(cursor)))


def fct_order_items_incremental(spark: SparkSession, raw_items: DataFrame, orders: DataFrame,
                                menu: DataFrame, path: str, full_refresh: bool = False,
                                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Load raw lines whose id is numerically above the largest loaded id (10 follows 9)."""
    part = sinks.bucket_of(["order_item_id"], buckets)
    if full_refresh or not sinks.keyed_exists(spark, path):
        _rebuild(facts.fct_order_items(stg_order_items(raw_items), orders, menu), path, part,
                 F.col("order_item_id").cast("bigint"), "bigint")
        return sinks.read_keyed(spark, path)
    cursor = _cursor(spark, path, F.col("order_item_id").cast("bigint"), 0)
    batch = facts.fct_order_items(order_items_after(raw_items, cursor), orders, menu)
    _load(spark, batch, path, ["order_item_id"], part, F.col("order_item_id").cast("bigint"),
          "bigint", cursor)
    return sinks.read_keyed(spark, path)


def _edge(as_of: dt.date | str, days: int) -> dt.date:
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of - dt.timedelta(days=days)


def _on_or_after(edge: dt.date) -> F.Column:
    """``date(ordered_at) >= edge`` written on the raw column, so Parquet can
    skip row groups by their min/max statistics."""
    return F.col("ordered_at") >= F.lit(dt.datetime.combine(edge, dt.time())).cast("timestamp_ntz")


def fct_daily_revenue_incremental(spark: SparkSession, orders_fact: DataFrame, path: str,
                                  as_of, days: int = 7, carry_forward: bool = False,
                                  full_refresh: bool = False) -> DataFrame:
    """Recompute dates on or after ``as_of - days``; older dates stay frozen.

    The running total of recomputed dates restarts at the edge, so it disagrees
    with a full build unless ``carry_forward`` adds the target's revenue of
    every non-NULL date before the edge.
    """
    part = sinks.date_part("revenue_date")
    if full_refresh or not sinks.keyed_exists(spark, path):
        _rebuild(facts.fct_daily_revenue(orders_fact), path, part)
        return sinks.read_keyed(spark, path)
    edge = _edge(as_of, days)
    recent = orders_fact.where(_on_or_after(edge))
    daily = facts.daily_revenue(recent)
    w = (Window.orderBy(F.col("revenue_date").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum("daily_revenue_usd").over(w)
    if carry_forward:
        frozen = (sinks.read_keyed(spark, path)
                  .where(F.col("revenue_date") < F.lit(edge))
                  .agg(F.sum("daily_revenue_usd")).first()[0])
        if frozen is not None:
            running = running + F.lit(frozen).cast("decimal(20,2)")
    batch = daily.select("revenue_date", "daily_revenue_usd",
                         running.cast("decimal(20,2)").alias("running_total_revenue_usd"))
    sinks.bounded_upsert(spark, batch, path, ["revenue_date"], part,
                         F.col("revenue_date") >= F.lit(edge))
    return sinks.read_keyed(spark, path)


def fct_restaurant_daily_incremental(spark: SparkSession, orders_fact: DataFrame, path: str,
                                     as_of, days: int = 7,
                                     full_refresh: bool = False) -> DataFrame:
    """Recompute restaurant-days on or after ``as_of - days``; older days stay frozen."""
    part = sinks.date_part("revenue_date")
    if full_refresh or not sinks.keyed_exists(spark, path):
        _rebuild(facts.fct_restaurant_daily(orders_fact), path, part)
        return sinks.read_keyed(spark, path)
    edge = _edge(as_of, days)
    batch = facts.fct_restaurant_daily(orders_fact.where(_on_or_after(edge)))
    sinks.bounded_upsert(spark, batch, path, ["restaurant_id", "revenue_date"], part,
                         F.col("revenue_date") >= F.lit(edge))
    return sinks.read_keyed(spark, path)


def orders_missed_by_cursor(orders: DataFrame, target: DataFrame) -> DataFrame:
    """Staged orders absent from the order fact, with why: NULL time or late arrival.

    After a cursor run every order newer than the cursor is loaded, so an
    absent order with a time arrived at or before the cursor ('late').
    """
    staged = orders.groupBy("order_id").agg(F.max("ordered_at").alias("ordered_at"))
    missing = staged.join(target.select("order_id").distinct(), "order_id", "left_anti")
    reason = F.when(F.col("ordered_at").isNull(), F.lit("null_time")).otherwise(F.lit("late"))
    return missing.select("order_id", "ordered_at", reason.alias("reason"))
