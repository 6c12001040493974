"""Dimensions: entity attributes with lifetime measures.

Each measure is aggregated per key *before* the join (partial aggregation on
the map side, so a hot restaurant or courier costs one combined row per task),
then left-joined to the entity, so the join sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import round_half_away

DELIVERED = "delivered"
TOP_PERFORMER_THRESHOLD = 2500


def _zero(dtype: str) -> F.Column:
    return F.lit(0).cast(dtype)


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with order count, delivered revenue and first/last order time.

    Count and times cover all statuses; revenue counts delivered orders only.
    """
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"),
             F.sum(F.when(F.col("status") == DELIVERED, F.col("total_amount_usd")))
             .alias("lifetime_revenue_usd"),
             F.min("ordered_at").alias("first_order_at"),
             F.max("ordered_at").alias("last_order_at"))
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .select(
            "customer_id", "first_name", "last_name", "email", "phone_number", "city",
            F.year("signup_date").cast("bigint").alias("signup_year"),
            F.coalesce("total_orders", _zero("bigint")).alias("total_orders"),
            F.coalesce("lifetime_revenue_usd", _zero("decimal(20,2)"))
            .cast("decimal(20,2)").alias("lifetime_revenue_usd"),
            "signup_date", "first_order_at", "last_order_at",
        )
    )


def restaurant_delivered_revenue(orders: DataFrame) -> DataFrame:
    """Per restaurant: all-status order count and delivered revenue."""
    return (
        orders.where(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("total_orders"),
             F.sum(F.when(F.col("status") == DELIVERED, F.col("total_amount_usd")))
             .alias("total_revenue_usd"))
    )


def dim_restaurants(restaurants: DataFrame, orders: DataFrame,
                    threshold: float = TOP_PERFORMER_THRESHOLD) -> DataFrame:
    """Restaurants with order count, delivered revenue and a top-performer flag."""
    revenue = F.coalesce("total_revenue_usd", _zero("decimal(20,2)")).cast("decimal(20,2)")
    return (
        restaurants.join(restaurant_delivered_revenue(orders), "restaurant_id", "left")
        .select(
            "restaurant_id", "restaurant_name", "cuisine_type", "city", "rating",
            F.coalesce("total_orders", _zero("bigint")).alias("total_orders"),
            revenue.alias("total_revenue_usd"),
            "is_active",
            (revenue >= F.lit(threshold).cast("decimal(20,2)")).alias("is_top_performer"),
            "opened_date",
        )
    )


def dim_menu_items(menu: DataFrame, items: DataFrame) -> DataFrame:
    """Menu items with quantity sold and line revenue over every order line."""
    sold = (
        items.groupBy("menu_item_id")
        .agg(F.sum("quantity").alias("total_quantity_sold"),
             F.sum("line_total_usd").alias("total_revenue_usd"))
    )
    return (
        menu.join(sold, "menu_item_id", "left")
        .select(
            "menu_item_id", "restaurant_id", "item_name", "category", "price_usd",
            F.coalesce("total_quantity_sold", _zero("bigint")).cast("bigint").alias("total_quantity_sold"),
            F.coalesce("total_revenue_usd", _zero("decimal(20,2)")).cast("decimal(20,2)")
            .alias("total_revenue_usd"),
            "is_available",
        )
    )


def _mean_double(c: str) -> F.Column:
    """Exact sum over count, as a double; NULL when there are no values."""
    return F.sum(F.col(c)).cast("double") / F.count(F.col(c))


def dim_couriers(deliveries: DataFrame) -> DataFrame:
    """One row per courier key and cleaned name, over rows with a name."""
    agg = (
        deliveries.where(F.col("courier_name").isNotNull())
        .groupBy("courier_id", "courier_name")
        .agg(F.max("courier_phone_number").alias("courier_phone_number"),
             F.count_if(F.col("delivery_status") == "failed").alias("failed_deliveries"),
             F.count(F.lit(1)).alias("total_deliveries"),
             _mean_double("distance_km").alias("mean_distance"),
             _mean_double("delivery_duration_min").alias("mean_duration"))
    )
    return agg.select(
        "courier_id", "courier_name", "courier_phone_number",
        F.col("failed_deliveries").cast("bigint").alias("failed_deliveries"),
        "total_deliveries",
        round_half_away("mean_distance", 2, 6).alias("average_distance_km"),
        round_half_away("mean_duration", 2, 6).alias("average_duration_min"),
        round_half_away(F.col("failed_deliveries").cast("double") / F.col("total_deliveries"), 4, 5)
        .alias("failure_rate"),
    )
