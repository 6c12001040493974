"""Streams of the marketplace: daily revenue per restaurant, and the delivery state of every order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numeric import to_cents
from ledgerline.functions.text import clean_text
from ledgerline.sources import sinks
from ledgerline.sources.tables import RAW_SCHEMAS
from ledgerline.streaming.runner import file_stream, run_foreach_batch

ORDER_COLUMNS = ["order_id", "customer_id", "restaurant_id", "order_timestamp", "status",
                 "total_amount_usd", "payment_method"]


def restaurant_daily_from_rows(rows: DataFrame) -> DataFrame:
    """Per restaurant and order date over distinct raw order rows."""
    delivered = clean_text("status") == "delivered"
    return (rows.groupBy("restaurant_id", F.to_date("order_timestamp").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(delivered).cast("bigint").alias("delivered_orders"),
                 F.coalesce(F.sum(F.when(delivered, to_cents("total_amount_usd"))),
                            F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("delivered_revenue_usd")))


def restaurant_revenue_stream(spark: SparkSession, source: str, ledger_path: str, output_path: str,
                              checkpoint: str, trigger: str = "availableNow",
                              max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep per-restaurant daily orders and delivered revenue current as orders stream in.

    Each micro-batch upserts its distinct rows into a ledger keyed by every
    column (so a row repeated in a later batch, or a replayed batch, adds
    nothing), partitioned by order date; the (restaurant, date) keys it
    touched are recomputed from the ledger and upserted into ``output_path``.
    Late orders update their own day; nothing is dropped for lateness.
    """
    stream = file_stream(spark, source, RAW_SCHEMAS["raw_orders"], max_files_per_trigger)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(F.col("order_timestamp").isNotNull()).select(*ORDER_COLUMNS).dropDuplicates()
        part = sinks.date_part("order_timestamp")
        sinks.keyed_upsert(spark, rows, ledger_path, ORDER_COLUMNS, part, null_safe=True)
        touched = rows.select("restaurant_id", F.to_date("order_timestamp").alias("order_date")).distinct()
        ledger = sinks.read_parts_of(spark, ledger_path, rows)
        mine = ledger.join(touched, (ledger.restaurant_id == touched.restaurant_id)
                           & (F.to_date(ledger.order_timestamp) == touched.order_date), "left_semi")
        sinks.keyed_upsert(spark, restaurant_daily_from_rows(mine), output_path,
                           ["restaurant_id", "order_date"], sinks.date_part("order_date"))

    return run_foreach_batch(stream, apply, checkpoint, trigger, wait=wait)


def tracking_events(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders and deliveries in one shape; a delivery without an order id belongs to no order."""
    delivered = F.when(clean_text("delivery_status") == "delivered", F.col("delivery_timestamp"))
    none = F.lit(None).cast("timestamp_ntz")
    ordered = orders.select("order_id", F.lit(True).alias("is_order"), F.col("order_timestamp").alias("ordered_at"),
                            none.alias("picked_up_at"), none.alias("delivered_at"))
    return ordered.unionByName(deliveries.where(F.col("order_id").isNotNull()).select(
        "order_id", F.lit(False).alias("is_order"), none.alias("ordered_at"),
        F.col("pickup_timestamp").alias("picked_up_at"), delivered.alias("delivered_at")))


def apply_tracking_batch(spark: SparkSession, events: DataFrame, batch_id: int, path: str) -> None:
    """Merge one batch of ``tracking_events`` into the state table at ``path``.

    Every state is a count, a least or a greatest time, so the order of arrival doesn't matter. Each row keeps the
    last batch it took in: when a stopped batch is run again, rows it had already reached stay as they are.
    """
    new = events.groupBy("order_id").agg(
        F.bool_or("is_order").alias("known"), F.min("ordered_at").alias("ordered_at"),
        F.count_if(~F.col("is_order")).cast("bigint").alias("deliveries"),
        F.min("picked_up_at").alias("picked_up_at"), F.max("delivered_at").alias("delivered_at"),
    ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if sinks.keyed_exists(spark, path):
        old = sinks.read_parts_of(spark, path, new).alias("old")
        new = new.alias("new")
        merged = new.join(old, F.col("new.order_id").eqNullSafe(F.col("old.order_id")), "left")
        pending = F.col("old.batch_id").isNull() | (F.col("old.batch_id") < batch_id)
        new = merged.where(pending).select(
            "new.order_id",
            (F.col("new.known") | F.coalesce("old.known", F.lit(False))).alias("known"),
            F.least("new.ordered_at", "old.ordered_at").alias("ordered_at"),
            (F.col("new.deliveries") + F.coalesce("old.deliveries", F.lit(0))).alias("deliveries"),
            F.least("new.picked_up_at", "old.picked_up_at").alias("picked_up_at"),
            F.greatest("new.delivered_at", "old.delivered_at").alias("delivered_at"), "new.batch_id")
    sinks.keyed_upsert(spark, new, path, ["order_id"], sinks.bucket_of(["order_id"]), null_safe=True)


def read_tracking(spark: SparkSession, path: str) -> DataFrame:
    """The delivery state of every order that has arrived; deliveries still without an order are left out."""
    minutes = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("delivered_at")) / F.lit(60e6)
    return sinks.read_keyed(spark, path).where("known").select(
        "order_id", "ordered_at", "deliveries", "picked_up_at", "delivered_at", minutes.alias("total_min"))


def order_tracking_stream(spark: SparkSession, orders: str, deliveries: str, path: str, checkpoint: str,
                          trigger: str = "availableNow", max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep the delivery state of every order current while orders and deliveries arrive as two streams.

    One query reads both streams, so one checkpoint holds the progress of both and the state table has one writer.
    A delivery may come before its order, however late; it waits in the table, not in memory.
    """
    events = tracking_events(file_stream(spark, orders, RAW_SCHEMAS["raw_orders"], max_files_per_trigger),
                             file_stream(spark, deliveries, RAW_SCHEMAS["raw_deliveries"], max_files_per_trigger))
    return run_foreach_batch(events, lambda batch, epoch: apply_tracking_batch(spark, batch, epoch, path),
                             checkpoint, trigger, wait=wait)
