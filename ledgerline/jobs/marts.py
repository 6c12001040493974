"""Marts jobs: each builds one model or insight from the raw tables in ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import history
from ledgerline.plans.marts import analytics
from ledgerline.plans.marts import checks as rules
from ledgerline.plans.marts import couriers, cube, forecast, identity, insights
from ledgerline.plans.marts import quarantine as quarantine_plan
from ledgerline.plans.marts import refresh as marts_refresh_plan
from ledgerline.plans.marts.models import MartsModels
from ledgerline.session import apply_runtime_settings, run_dir
from ledgerline.sources import sinks
from ledgerline.sources.tables import MARTS_RAW, read_tables, table_path
from ledgerline.streaming import marts as marts_streams


def models(spark: SparkSession, root: str) -> MartsModels:
    apply_runtime_settings(spark)
    return MartsModels(read_tables(spark, root, MARTS_RAW))


def stg_customers(spark, root) -> DataFrame:
    return models(spark, root).stg_customers


def stg_restaurants(spark, root) -> DataFrame:
    return models(spark, root).stg_restaurants


def stg_menu_items(spark, root) -> DataFrame:
    return models(spark, root).stg_menu_items


def stg_orders(spark, root) -> DataFrame:
    return models(spark, root).stg_orders


def stg_order_items(spark, root) -> DataFrame:
    return models(spark, root).stg_order_items


def stg_deliveries(spark, root) -> DataFrame:
    return models(spark, root).stg_deliveries


def dim_customers(spark, root) -> DataFrame:
    return models(spark, root).dim_customers


def dim_restaurants(spark, root) -> DataFrame:
    return models(spark, root).dim_restaurants


def dim_menu_items(spark, root) -> DataFrame:
    return models(spark, root).dim_menu_items


def dim_couriers(spark, root) -> DataFrame:
    return models(spark, root).dim_couriers


def fct_orders(spark, root) -> DataFrame:
    return models(spark, root).fct_orders


def fct_order_items(spark, root) -> DataFrame:
    return models(spark, root).fct_order_items


def fct_deliveries(spark, root) -> DataFrame:
    return models(spark, root).fct_deliveries


def fct_daily_revenue(spark, root) -> DataFrame:
    return models(spark, root).fct_daily_revenue


def fct_restaurant_daily(spark, root) -> DataFrame:
    return models(spark, root).fct_restaurant_daily


def rpt_restaurant_daily_rank(spark, root) -> DataFrame:
    return models(spark, root).rpt_restaurant_daily_rank


def rpt_courier_average_delivery_time(spark, root) -> DataFrame:
    return models(spark, root).rpt_courier_average_delivery_time


def rpt_customer_30_day_average_spend(spark, root) -> DataFrame:
    return models(spark, root).rpt_customer_30_day_average_spend


def rpt_menu_item_sales_momentum(spark, root) -> DataFrame:
    return models(spark, root).rpt_menu_item_sales_momentum


def rpt_daily_new_customers(spark, root) -> DataFrame:
    return models(spark, root).rpt_daily_new_customers


def top_restaurants(spark, root, k: int | None = 10) -> DataFrame:
    return insights.top_restaurants(models(spark, root).dim_restaurants, k)


def daily_leaders(spark, root) -> DataFrame:
    return insights.daily_leaders(models(spark, root).rpt_restaurant_daily_rank)


def courier_performance(spark, root) -> DataFrame:
    return insights.courier_performance(models(spark, root).rpt_courier_average_delivery_time)


def latest_customer_spend(spark, root) -> DataFrame:
    return insights.latest_customer_spend(models(spark, root).rpt_customer_30_day_average_spend)


def rising_menu_items(spark, root, min_growth: float = 0.5) -> DataFrame:
    return insights.rising_menu_items(models(spark, root).rpt_menu_item_sales_momentum, min_growth)


def acquisition_curve(spark, root) -> DataFrame:
    return insights.acquisition_curve(models(spark, root).rpt_daily_new_customers)


def revenue_trend(spark, root, limit: int | None = None) -> DataFrame:
    return insights.revenue_trend(models(spark, root).fct_daily_revenue, limit)


# data checks ---------------------------------------------------------------



def check_unique(spark, root) -> DataFrame:
    return rules.staging_unique_violations(models(spark, root))


def check_not_null(spark, root) -> DataFrame:
    return rules.staging_not_null_counts(models(spark, root))


def check_accepted_values(spark, root) -> DataFrame:
    return rules.staging_accepted_value_violations(models(spark, root))


def check_relationships(spark, root) -> DataFrame:
    return rules.staging_relationship_violations(models(spark, root))


def check_order_amount(spark, root) -> DataFrame:
    return rules.check_order_amount(models(spark, root).fct_orders)


def check_line_total(spark, root) -> DataFrame:
    return rules.check_line_total(models(spark, root).fct_order_items)


def check_delivery_duration(spark, root) -> DataFrame:
    return rules.check_delivery_duration(models(spark, root).fct_deliveries)


def check_top_performer(spark, root) -> DataFrame:
    m = models(spark, root)
    return rules.check_top_performer(m.dim_restaurants, m.stg_orders)


def quality_report(spark, root) -> DataFrame:
    """Write every model once under a fresh run folder, then evaluate all checks."""
    m = models(spark, root)
    written = marts_refresh_plan.write_models(spark, m.raw, run_dir(spark, "quality"))
    return rules.quality_report(written)


def marts_quarantine(spark, root, out_root: str | None = None) -> DataFrame:
    """Split the staged tables under ``out_root`` (a fresh run folder by default) into ``kept`` and ``quarantined``."""
    out_root = out_root or run_dir(spark, "quarantine")
    return quarantine_plan.quarantine(spark, models(spark, root), f"{out_root}/kept", f"{out_root}/quarantined")


def marts_refresh(spark, root, as_of="2026-09-30", full_refresh: bool = False,
                  out_root: str | None = None) -> DataFrame:
    """Refresh the star schema under ``out_root`` (a fresh run folder by default)."""
    m = models(spark, root)
    return marts_refresh_plan.marts_refresh(spark, m.raw, out_root or run_dir(spark, "marts"), as_of,
                                  full_refresh)


# analytics -------------------------------------------------------------------

def menu_item_pairs(spark, root, min_orders: int = 2) -> DataFrame:
    return analytics.menu_item_pairs(models(spark, root).raw["raw_order_items"], min_orders)


def customer_rfm_scores(spark, root, as_of="2026-10-01") -> DataFrame:
    return analytics.customer_rfm_scores(models(spark, root).stg_orders, as_of)


def cohort_retention_weekly(spark, root) -> DataFrame:
    return analytics.cohort_retention_weekly(models(spark, root).stg_orders)


def distinct_customers_per_restaurant_approx(spark, root) -> DataFrame:
    return analytics.distinct_customers_per_restaurant(models(spark, root).raw["raw_orders"])


def order_amount_quantiles_approx(spark, root) -> DataFrame:
    return analytics.order_amount_quantiles(models(spark, root).raw["raw_orders"])


def customer_identity(spark, root, max_shared: int = 20) -> DataFrame:
    return identity.customer_identity(models(spark, root).raw["raw_customers"], max_shared)


PROFILED = ["order_id", "customer_id", "restaurant_id", "status", "total_amount_usd", "payment_method"]


def quality_history(spark, root, days: int = 7, base: str | None = None) -> DataFrame:
    """Profile each day's orders into a lasting table; return the profile of the week up to each day.

    ``base`` is the folder of that table. ``operators.history.period_profile`` profiles any other period from it.
    """
    orders = models(spark, root).raw["raw_orders"]
    path = f"{base or run_dir(spark, 'quality-history')}/order_profiles"
    history.store_profiles(spark, history.load_profiles(orders, "order_timestamp", PROFILED, "total_amount_usd"), path)
    return history.trailing_profiles(spark, path, days)


def market_revenue_cube(spark, root) -> DataFrame:
    m = models(spark, root)
    return cube.market_revenue_cube(m.stg_orders, m.stg_restaurants)


def courier_daily_load(spark, root) -> DataFrame:
    return couriers.courier_daily_load(models(spark, root).stg_deliveries)


def restaurant_demand_forecast(spark, root, start: str = "2026-09-17") -> DataFrame:
    """Two weeks of daily orders from ``start`` on, forecast from the orders before it."""
    return forecast.restaurant_demand_forecast(models(spark, root).raw["raw_orders"], dt.date.fromisoformat(start))


def restaurant_revenue_stream(spark, root, trigger: str = "availableNow", base: str | None = None) -> DataFrame:
    """Stream raw orders into per-restaurant daily revenue; return the table.

    A run with the ``base`` folder of an earlier one resumes it.
    """
    apply_runtime_settings(spark)
    base = base or run_dir(spark, "orders-stream")
    marts_streams.restaurant_revenue_stream(spark, table_path(root, "raw_orders"), f"{base}/ledger",
                                            f"{base}/daily", f"{base}/checkpoint", trigger)
    return sinks.read_keyed(spark, f"{base}/daily")


def order_tracking_stream(spark, root, trigger: str = "availableNow", base: str | None = None) -> DataFrame:
    """Stream raw orders and deliveries into the delivery state of every order; return it.

    A run with the ``base`` folder of an earlier one resumes it.
    """
    apply_runtime_settings(spark)
    base = base or run_dir(spark, "order-tracking")
    marts_streams.order_tracking_stream(spark, table_path(root, "raw_orders"), table_path(root, "raw_deliveries"),
                                        f"{base}/orders", f"{base}/checkpoint", trigger)
    return marts_streams.read_tracking(spark, f"{base}/orders")


def delivery_duration_model(spark, root) -> DataFrame:
    from ledgerline.plans.marts.prediction import delivery_duration_model as fit_and_score
    m = models(spark, root)
    return fit_and_score(m.stg_deliveries, m.stg_orders)


def customer_segments_kmeans(spark, root, k: int = 5) -> DataFrame:
    from ledgerline.plans.marts.segments import customer_segments
    return customer_segments(models(spark, root).stg_orders, k=k)
