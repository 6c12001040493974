"""Facts: orders, order lines, deliveries and the daily revenue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FCT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "restaurant_id", "status", "payment_method", "delivery_status",
    "total_amount_usd", "item_count", "items_subtotal_usd", "delivery_duration_min",
    "distance_km", "order_date", "ordered_at",
]

FCT_ORDER_ITEMS_COLUMNS = [
    "order_item_id", "order_id", "customer_id", "restaurant_id", "menu_item_id", "item_name",
    "category", "order_status", "quantity", "unit_price_usd", "line_total_usd", "ordered_at",
]

FCT_DELIVERIES_COLUMNS = [
    "delivery_id", "order_id", "courier_id", "delivery_status", "delivery_duration_min",
    "distance_km", "delivered_at",
]


def order_line_totals(items: DataFrame) -> DataFrame:
    """Per order: summed quantity and line totals (one row per order id)."""
    return items.groupBy("order_id").agg(
        F.sum("quantity").alias("item_count"),
        F.sum("line_total_usd").alias("items_subtotal_usd"),
    )


def fct_orders(orders: DataFrame, items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each order with its line totals and its delivery (two deliveries, two rows).

    Lines are aggregated per order before the join, so both joins are on
    ``order_id`` against at most a few rows per key.
    """
    delivery = deliveries.select("order_id", "delivery_status", "delivery_duration_min", "distance_km")
    return (
        orders.join(order_line_totals(items), "order_id", "left")
        .join(delivery, "order_id", "left")
        .select(
            "order_id", "customer_id", "restaurant_id", "status", "payment_method",
            "delivery_status", "total_amount_usd",
            F.coalesce(F.col("item_count").cast("bigint"), F.lit(0).cast("bigint")).alias("item_count"),
            F.coalesce(F.col("items_subtotal_usd"), F.lit(0).cast("decimal(20,2)"))
            .cast("decimal(20,2)").alias("items_subtotal_usd"),
            "delivery_duration_min", "distance_km",
            F.to_date("ordered_at").alias("order_date"),
            "ordered_at",
        )
    )


def fct_order_items(items: DataFrame, orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Each line with its order's customer, restaurant, status and time.

    Lines whose order is missing are dropped; the menu item is optional. The
    menu side is a lookup table: Spark broadcasts it when its measured size
    is under the broadcast threshold, otherwise AQE splits the hot-item
    partitions of the sort-merge join.
    """
    order_cols = orders.select("order_id", "customer_id", "restaurant_id",
                               F.col("status").alias("order_status"), "ordered_at")
    menu_cols = menu.select("menu_item_id", "item_name", "category")
    return (
        items.join(order_cols, "order_id", "inner")
        .join(menu_cols, "menu_item_id", "left")
        .select(*FCT_ORDER_ITEMS_COLUMNS)
    )


def fct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Seven columns of every staged delivery, whatever its status."""
    return deliveries.select(*FCT_DELIVERIES_COLUMNS)


def running_total(df: DataFrame, order_col: str, value_col: str, name: str,
                  partition_cols=()) -> DataFrame:
    """Cumulative sum in ``order_col`` order, NULL ordering last.

    The caller passes an aggregate with one row per (partition, order value),
    so the default RANGE frame and a ROWS frame agree.
    """
    w = (Window.partitionBy(*partition_cols).orderBy(F.col(order_col).asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(value_col).over(w))


def daily_revenue(orders_fact: DataFrame) -> DataFrame:
    """Revenue per order date (NULL date is one group)."""
    return (orders_fact.groupBy(F.to_date("ordered_at").alias("revenue_date"))
            .agg(F.sum("total_amount_usd").cast("decimal(20,2)").alias("daily_revenue_usd")))


def fct_daily_revenue(orders_fact: DataFrame) -> DataFrame:
    """Daily revenue with its running total (all statuses).

    The window runs in one partition, but only over one row per day.
    """
    out = running_total(daily_revenue(orders_fact), "revenue_date", "daily_revenue_usd",
                        "running_total_revenue_usd")
    return out.select("revenue_date", "daily_revenue_usd",
                      F.col("running_total_revenue_usd").cast("decimal(20,2)")
                      .alias("running_total_revenue_usd"))


def fct_restaurant_daily(orders_fact: DataFrame) -> DataFrame:
    """Revenue per restaurant and order date (all statuses)."""
    return (orders_fact
            .groupBy("restaurant_id", F.to_date("ordered_at").alias("revenue_date"))
            .agg(F.sum("total_amount_usd").cast("decimal(20,2)").alias("daily_revenue_usd")))
