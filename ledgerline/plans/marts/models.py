"""The star schema's model graph, built lazily from the raw tables.

raw_* -> stg_* -> dim_* / fct_* -> rpt_* -> insights. Each property builds its
DataFrame once per instance; Spark plans the whole chain for each output.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame

from ledgerline.plans.marts import dimensions, facts, reports, staging


class MartsModels:
    def __init__(self, raw: dict[str, DataFrame]):
        self.raw = raw

    # staging
    @functools.cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["raw_customers"])

    @functools.cached_property
    def stg_restaurants(self) -> DataFrame:
        return staging.stg_restaurants(self.raw["raw_restaurants"])

    @functools.cached_property
    def stg_menu_items(self) -> DataFrame:
        return staging.stg_menu_items(self.raw["raw_menu_items"])

    @functools.cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["raw_orders"])

    @functools.cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["raw_order_items"])

    @functools.cached_property
    def stg_deliveries(self) -> DataFrame:
        return staging.stg_deliveries(self.raw["raw_deliveries"])

    # dimensions
    @functools.cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.stg_customers, self.stg_orders)

    @functools.cached_property
    def dim_restaurants(self) -> DataFrame:
        return dimensions.dim_restaurants(self.stg_restaurants, self.stg_orders)

    @functools.cached_property
    def dim_menu_items(self) -> DataFrame:
        return dimensions.dim_menu_items(self.stg_menu_items, self.stg_order_items)

    @functools.cached_property
    def dim_couriers(self) -> DataFrame:
        return dimensions.dim_couriers(self.stg_deliveries)

    # facts
    @functools.cached_property
    def fct_orders(self) -> DataFrame:
        return facts.fct_orders(self.stg_orders, self.stg_order_items, self.stg_deliveries)

    @functools.cached_property
    def fct_order_items(self) -> DataFrame:
        return facts.fct_order_items(self.stg_order_items, self.stg_orders, self.stg_menu_items)

    @functools.cached_property
    def fct_deliveries(self) -> DataFrame:
        return facts.fct_deliveries(self.stg_deliveries)

    @functools.cached_property
    def fct_daily_revenue(self) -> DataFrame:
        return facts.fct_daily_revenue(self.fct_orders)

    @functools.cached_property
    def fct_restaurant_daily(self) -> DataFrame:
        return facts.fct_restaurant_daily(self.fct_orders)

    # reports
    @functools.cached_property
    def rpt_restaurant_daily_rank(self) -> DataFrame:
        return reports.rpt_restaurant_daily_rank(self.fct_restaurant_daily)

    @functools.cached_property
    def rpt_courier_average_delivery_time(self) -> DataFrame:
        return reports.rpt_courier_average_delivery_time(self.fct_deliveries)

    @functools.cached_property
    def rpt_customer_30_day_average_spend(self) -> DataFrame:
        return reports.rpt_customer_30_day_average_spend(self.fct_orders)

    @functools.cached_property
    def rpt_menu_item_sales_momentum(self) -> DataFrame:
        return reports.rpt_menu_item_sales_momentum(self.fct_order_items)

    @functools.cached_property
    def rpt_daily_new_customers(self) -> DataFrame:
        return reports.rpt_daily_new_customers(self.fct_orders)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)


MODEL_NAMES = [
    "stg_customers", "stg_restaurants", "stg_menu_items", "stg_orders", "stg_order_items",
    "stg_deliveries", "dim_customers", "dim_restaurants", "dim_menu_items", "dim_couriers",
    "fct_orders", "fct_order_items", "fct_deliveries", "fct_daily_revenue", "fct_restaurant_daily",
    "rpt_restaurant_daily_rank", "rpt_courier_average_delivery_time",
    "rpt_customer_30_day_average_spend", "rpt_menu_item_sales_momentum", "rpt_daily_new_customers",
]
