"""The insight queries analysts run on the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_restaurants(dim_restaurants: DataFrame, k: int | None = 10) -> DataFrame:
    """Top performers by delivered revenue; ties broken by restaurant id text.

    Sorting then limiting plans as TakeOrderedAndProject (a per-task top-k
    merged on one task), so only k rows per task move.
    """
    out = (dim_restaurants.where(F.col("is_top_performer"))
           .orderBy(F.col("total_revenue_usd").desc_nulls_last(), F.col("restaurant_id").asc_nulls_last())
           .select("restaurant_id", "restaurant_name", "cuisine_type", "total_revenue_usd"))
    return out if k is None else out.limit(k)


def daily_leaders(rank_report: DataFrame) -> DataFrame:
    """Rank-one restaurants of each day, ties included, newest day first."""
    return (rank_report.where(F.col("daily_revenue_rank") == 1)
            .select("revenue_date", "restaurant_id", "daily_revenue_usd")
            .orderBy(F.col("revenue_date").desc_nulls_last(), F.col("restaurant_id").asc_nulls_last()))


def courier_performance(courier_report: DataFrame) -> DataFrame:
    """Courier daily means and their gap to the overall mean, fastest first."""
    return (courier_report
            .select("courier_id", "average_delivery_duration_min", "difference_from_overall_average_min")
            .orderBy(F.col("average_delivery_duration_min").asc_nulls_last()))


def latest_customer_spend(spend_report: DataFrame) -> DataFrame:
    """Each customer's newest rolling-average row (NULL date only if no other)."""
    w = Window.partitionBy("customer_id").orderBy(F.col("order_date").desc_nulls_last())
    return (spend_report.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select("customer_id", "order_date", "rolling_30_day_average_spend_usd"))


def rising_menu_items(momentum: DataFrame, min_growth: float = 0.5) -> DataFrame:
    """Item days whose growth rate is strictly above ``min_growth``, newest first."""
    return (momentum.where(F.col("daily_sales_growth_rate") > F.lit(min_growth))
            .select("menu_item_id", "order_date", "daily_sales_growth_rate")
            .orderBy(F.col("order_date").desc_nulls_last()))


def acquisition_curve(new_customers: DataFrame) -> DataFrame:
    """New customers per first-order date in date order."""
    return new_customers.orderBy(F.col("signup_date").asc_nulls_last())


def revenue_trend(daily_revenue: DataFrame, limit: int | None = None) -> DataFrame:
    """Daily revenue and running total in date order, optionally the first rows."""
    out = daily_revenue.orderBy(F.col("revenue_date").asc_nulls_last())
    return out if limit is None else out.limit(limit)
