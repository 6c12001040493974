"""Delivered revenue by cuisine, city and month, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITS = {"by_cuisine": "cuisine_type", "by_city": "city", "by_month": "order_month"}


def market_revenue_cube(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Orders, distinct customers and revenue of delivered orders on all eight levels of the three splits.

    ``by_*`` tell a subtotal over all values from a group whose value is NULL. Orders of unknown restaurants count
    with NULL cuisine and city. A restaurant listed several times counts once, with its least cuisine and city.

    Orders are first summed per restaurant, month and customer. Only these sums are copied to the eight levels, each
    still split by customer, so the grand total is no hot group and customers are counted without sets.
    """
    sums = (orders.where(F.col("status") == "delivered")
            .groupBy("restaurant_id", F.trunc("ordered_at", "month").alias("order_month"), "customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount_usd").alias("revenue_usd")))
    places = (restaurants.where(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id")
              .agg(F.min(F.struct("cuisine_type", "city")).alias("place")).select("restaurant_id", "place.*"))
    placed = sums.join(places, "restaurant_id", "left")
    columns = list(SPLITS.values())
    levels = [[*split, "customer_id"] for n in range(len(columns) + 1) for split in combinations(columns, n)]
    flags = [(F.grouping(c) == 0).alias(by) for by, c in SPLITS.items()]
    per_customer = placed.groupingSets([[F.col(c) for c in level] for level in levels], *columns, "customer_id").agg(
        *flags, F.sum("orders").alias("orders"), F.sum("revenue_usd").alias("revenue_usd"))
    return per_customer.groupBy(*SPLITS, *columns).agg(
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("customers"),
        F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast("decimal(20,2)").alias("revenue_usd"))
