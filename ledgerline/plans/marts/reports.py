"""Reports: rankings, rolling averages, momentum and acquisition curves.

Every window here runs over a per-key daily aggregate, never over raw rows,
so a partition holds at most one row per day of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.marts.facts import running_total


def rpt_restaurant_daily_rank(restaurant_daily: DataFrame) -> DataFrame:
    """Rank restaurants within each day by revenue; ties share a rank, gaps follow."""
    w = Window.partitionBy("revenue_date").orderBy(F.col("daily_revenue_usd").desc_nulls_last())
    return restaurant_daily.select(
        "restaurant_id", "revenue_date", "daily_revenue_usd",
        F.rank().over(w).cast("bigint").alias("daily_revenue_rank"),
    )


def rpt_courier_average_delivery_time(deliveries_fact: DataFrame) -> DataFrame:
    """Delivered count and mean duration per courier and day, minus the overall mean.

    The overall mean is a mean over delivered rows (not of daily means). It is
    a scalar subquery: computed once and used as a value, with no join.
    """
    delivered = deliveries_fact.where(F.col("delivery_status") == "delivered")
    daily = (delivered
             .groupBy("courier_id", F.to_date("delivered_at").alias("delivery_date"))
             .agg(F.count(F.lit(1)).alias("total_deliveries"),
                  F.avg("delivery_duration_min").alias("average_delivery_duration_min")))
    overall = delivered.agg(F.avg("delivery_duration_min")).scalar()
    return daily.select(
        "courier_id", "total_deliveries",
        F.col("average_delivery_duration_min").cast("double").alias("average_delivery_duration_min"),
        (F.col("average_delivery_duration_min") - overall).cast("double")
        .alias("difference_from_overall_average_min"),
        "delivery_date",
    )


def rpt_customer_30_day_average_spend(orders_fact: DataFrame, periods: int = 30) -> DataFrame:
    """Daily spend per customer and its mean over the customer's last 30 order days.

    The frame counts rows (days that had orders), however far apart they are.
    """
    daily = (orders_fact
             .groupBy("customer_id", F.col("order_date"))
             .agg(F.sum("total_amount_usd").cast("decimal(20,2)").alias("daily_spend_usd")))
    w = (Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_last())
         .rowsBetween(-(periods - 1), Window.currentRow))
    avg = F.sum("daily_spend_usd").over(w).cast("double") / F.count("daily_spend_usd").over(w)
    return daily.select("customer_id", "daily_spend_usd",
                        avg.alias("rolling_30_day_average_spend_usd"), "order_date")


def rpt_menu_item_sales_momentum(order_items_fact: DataFrame) -> DataFrame:
    """Daily sales per item, the previous sales day's value and the growth rate.

    An item's first sales day has no day before it: the previous value is 0 and the
    growth rate equals the sales. Later on, growth over a day without sales is NULL.
    """
    daily = (order_items_fact
             .groupBy("menu_item_id", F.to_date("ordered_at").alias("order_date"))
             .agg(F.sum("line_total_usd").cast("decimal(20,2)").alias("daily_sales_usd")))
    w = Window.partitionBy("menu_item_id").orderBy(F.col("order_date").asc_nulls_last())
    x = F.col("daily_sales_usd")
    first = F.row_number().over(w) == 1
    prev = F.when(first, F.lit(0)).otherwise(F.lag(x).over(w)).cast("decimal(20,2)")
    growth = (F.when(first, x.cast("double"))
              .when(prev != 0, (x - prev).cast("double") / prev.cast("double")))
    return daily.select(
        "menu_item_id", "order_date", "daily_sales_usd",
        prev.alias("previous_day_sales_usd"),
        growth.alias("daily_sales_growth_rate"),
    )


def rpt_daily_new_customers(orders_fact: DataFrame) -> DataFrame:
    """Customers counted on their first *order* date, with a cumulative total."""
    first = (orders_fact.groupBy("customer_id")
             .agg(F.min(F.to_date("ordered_at")).alias("signup_date")))
    per_day = first.groupBy("signup_date").agg(F.count("customer_id").alias("new_customers"))
    out = running_total(per_day, "signup_date", "new_customers", "running_total_customers")
    return out.select("signup_date", F.col("new_customers").cast("bigint").alias("new_customers"),
                      F.col("running_total_customers").cast("bigint").alias("running_total_customers"))
