"""Refresh the whole star schema in dependency order, then check it.

Order: staging (published as views over the raw tables), the three cursor facts,
the two lookback facts (over the order fact just written), dimensions and
reports (rebuilt whole), then every declared check over the written tables.
Each written table is read back for the next step, so no step recomputes the
lineage of an earlier one. A full refresh rebuilds the facts and so recovers
rows the cursors missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.marts import checks, dimensions, facts, reports
from ledgerline.plans.marts import incremental as inc
from ledgerline.plans.marts.models import MartsModels
from ledgerline.session import path_exists
from ledgerline.sources import sinks


#: Models that are published to SQL as views instead of being stored.
STAGING_VIEWS = ("stg_customers", "stg_restaurants", "stg_menu_items", "stg_orders", "stg_order_items",
                 "stg_deliveries")


class WrittenModels:
    """Models read from written tables under ``root`` (staging stays lazy)."""

    def __init__(self, spark: SparkSession, root: str, staging: MartsModels | None = None):
        self.spark, self.root, self.staging = spark, root.rstrip("/"), staging
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def put(self, name: str, df: DataFrame) -> DataFrame:
        sinks.table_replace(df, self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name.startswith("fct_") and path_exists(self.spark, f"{self.path(name)}/{sinks.SCHEMA_DIR}"):
                self._cache[name] = sinks.read_keyed(self.spark, self.path(name))
            else:
                self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def model(self, name: str) -> DataFrame:
        if name.startswith("stg_") and self.staging is not None:
            return self.staging.model(name)
        return self.read(name)


def refresh_models(spark: SparkSession, raw: dict[str, DataFrame], root: str, as_of,
                   full_refresh: bool = False, lookback_days: int = 7) -> WrittenModels:
    """Refresh every model under ``root`` in dependency order; return them read back.

    Cursor facts load only new rows unless ``full_refresh``; daily facts
    recompute ``lookback_days`` before ``as_of``; dimensions and reports are
    rebuilt whole from the written facts.
    """
    staging = MartsModels(raw)
    for name in STAGING_VIEWS:
        sinks.view_publish(staging.model(name), name)
    out = WrittenModels(spark, root, staging)
    inc.fct_orders_incremental(spark, staging.stg_orders, staging.stg_order_items,
                               staging.stg_deliveries, out.path("fct_orders"), full_refresh)
    inc.fct_order_items_incremental(spark, raw["raw_order_items"], staging.stg_orders,
                                    staging.stg_menu_items, out.path("fct_order_items"), full_refresh)
    inc.fct_deliveries_incremental(spark, staging.stg_deliveries, out.path("fct_deliveries"),
                                   full_refresh)
    orders_fact = out.read("fct_orders")
    inc.fct_daily_revenue_incremental(spark, orders_fact, out.path("fct_daily_revenue"), as_of,
                                      lookback_days, full_refresh=full_refresh)
    inc.fct_restaurant_daily_incremental(spark, orders_fact, out.path("fct_restaurant_daily"), as_of,
                                         lookback_days, full_refresh=full_refresh)
    out.put("dim_customers", dimensions.dim_customers(staging.stg_customers, staging.stg_orders))
    out.put("dim_restaurants", dimensions.dim_restaurants(staging.stg_restaurants, staging.stg_orders))
    out.put("dim_menu_items", dimensions.dim_menu_items(staging.stg_menu_items, staging.stg_order_items))
    out.put("dim_couriers", dimensions.dim_couriers(staging.stg_deliveries))
    out.put("rpt_restaurant_daily_rank",
            reports.rpt_restaurant_daily_rank(out.read("fct_restaurant_daily")))
    out.put("rpt_courier_average_delivery_time",
            reports.rpt_courier_average_delivery_time(out.read("fct_deliveries")))
    out.put("rpt_customer_30_day_average_spend",
            reports.rpt_customer_30_day_average_spend(orders_fact))
    out.put("rpt_menu_item_sales_momentum",
            reports.rpt_menu_item_sales_momentum(out.read("fct_order_items")))
    out.put("rpt_daily_new_customers", reports.rpt_daily_new_customers(orders_fact))
    return out


def write_models(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> WrittenModels:
    """Write every model once as a plain table, in dependency order, for checking.

    Each model is computed from the already written tables upstream of it,
    so no model's lineage is recomputed; staging stays lazy.
    """
    staging = MartsModels(raw)
    out = WrittenModels(spark, root, staging)
    out.put("fct_orders", facts.fct_orders(staging.stg_orders, staging.stg_order_items,
                                           staging.stg_deliveries))
    out.put("fct_order_items", facts.fct_order_items(staging.stg_order_items, staging.stg_orders,
                                                     staging.stg_menu_items))
    out.put("fct_deliveries", facts.fct_deliveries(staging.stg_deliveries))
    orders_fact = out.read("fct_orders")
    out.put("fct_daily_revenue", facts.fct_daily_revenue(orders_fact))
    out.put("fct_restaurant_daily", facts.fct_restaurant_daily(orders_fact))
    out.put("dim_customers", dimensions.dim_customers(staging.stg_customers, staging.stg_orders))
    out.put("dim_restaurants", dimensions.dim_restaurants(staging.stg_restaurants, staging.stg_orders))
    out.put("dim_menu_items", dimensions.dim_menu_items(staging.stg_menu_items, staging.stg_order_items))
    out.put("dim_couriers", dimensions.dim_couriers(staging.stg_deliveries))
    out.put("rpt_restaurant_daily_rank",
            reports.rpt_restaurant_daily_rank(out.read("fct_restaurant_daily")))
    out.put("rpt_courier_average_delivery_time",
            reports.rpt_courier_average_delivery_time(out.read("fct_deliveries")))
    out.put("rpt_customer_30_day_average_spend", reports.rpt_customer_30_day_average_spend(orders_fact))
    out.put("rpt_menu_item_sales_momentum",
            reports.rpt_menu_item_sales_momentum(out.read("fct_order_items")))
    out.put("rpt_daily_new_customers", reports.rpt_daily_new_customers(orders_fact))
    return out


def marts_refresh(spark: SparkSession, raw: dict[str, DataFrame], root: str, as_of,
                  full_refresh: bool = False, lookback_days: int = 7) -> DataFrame:
    """Refresh every model under ``root`` and return the quality report written beside them."""
    out = refresh_models(spark, raw, root, as_of, full_refresh, lookback_days)
    return out.put("quality_report", checks.quality_report(out))
