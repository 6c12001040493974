"""The star schema's declared data checks and its four business-rule checks.

Generic checks are declared as data below; ``quality_report`` evaluates all
of them (plus the business rules) into one table of
``table_name, check_name, failures, passed``. Not-null checks of one table
share a single aggregate, so each model is scanned once for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import quality
from ledgerline.plans.marts.dimensions import TOP_PERFORMER_THRESHOLD

# Declared unique columns, per model.
UNIQUE = {
    "stg_customers": ["customer_id"],
    "stg_restaurants": ["restaurant_id"],
    "stg_menu_items": ["menu_item_id"],
    "stg_orders": ["order_id"],
    "stg_order_items": ["order_item_id"],
    "stg_deliveries": ["delivery_id", "order_id"],
    "dim_customers": ["customer_id"],
    "dim_restaurants": ["restaurant_id"],
    "dim_menu_items": ["menu_item_id"],
    "dim_couriers": ["courier_id", "courier_name"],
    "fct_orders": ["order_id"],
    "fct_order_items": ["order_item_id"],
    "fct_deliveries": ["delivery_id"],
    "fct_daily_revenue": ["revenue_date"],
    "rpt_daily_new_customers": ["signup_date"],
}

# Declared not-null columns, per model.
NOT_NULL = {
    "stg_customers": ["customer_id"],
    "stg_restaurants": ["restaurant_id", "is_active"],
    "stg_menu_items": ["menu_item_id", "restaurant_id"],
    "stg_orders": ["order_id", "customer_id", "restaurant_id", "ordered_at", "payment_method"],
    "stg_order_items": ["order_item_id", "order_id", "menu_item_id", "quantity"],
    "stg_deliveries": ["delivery_id", "order_id"],
    "dim_customers": ["customer_id", "total_orders"],
    "dim_restaurants": ["restaurant_id", "cuisine_type", "is_active"],
    "dim_menu_items": ["menu_item_id", "restaurant_id", "total_quantity_sold"],
    "dim_couriers": ["courier_id", "courier_name"],
    "fct_orders": ["order_id", "customer_id", "restaurant_id", "ordered_at", "order_date",
                   "total_amount_usd"],
    "fct_order_items": ["order_item_id", "order_id", "menu_item_id", "quantity", "line_total_usd"],
    "fct_deliveries": ["delivery_id", "order_id", "courier_id", "delivered_at", "delivery_status",
                       "delivery_duration_min", "distance_km"],
    "fct_daily_revenue": ["revenue_date", "daily_revenue_usd", "running_total_revenue_usd"],
    "fct_restaurant_daily": ["restaurant_id", "revenue_date", "daily_revenue_usd"],
    "rpt_customer_30_day_average_spend": ["customer_id", "order_date", "daily_spend_usd",
                                          "rolling_30_day_average_spend_usd"],
    "rpt_restaurant_daily_rank": ["restaurant_id", "revenue_date", "daily_revenue_usd",
                                  "daily_revenue_rank"],
    "rpt_courier_average_delivery_time": ["courier_id", "delivery_date", "total_deliveries",
                                          "average_delivery_duration_min",
                                          "difference_from_overall_average_min"],
    "rpt_daily_new_customers": ["signup_date", "new_customers", "running_total_customers"],
    "rpt_menu_item_sales_momentum": ["menu_item_id", "order_date", "daily_sales_usd",
                                     "previous_day_sales_usd", "daily_sales_growth_rate"],
}

# Declared relationships: (child model, child column, parent model, parent column).
RELATIONSHIPS = [
    ("stg_menu_items", "restaurant_id", "stg_restaurants", "restaurant_id"),
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_orders", "restaurant_id", "stg_restaurants", "restaurant_id"),
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "menu_item_id", "stg_menu_items", "menu_item_id"),
    ("stg_deliveries", "order_id", "stg_orders", "order_id"),
    ("dim_menu_items", "restaurant_id", "dim_restaurants", "restaurant_id"),
    ("fct_orders", "customer_id", "dim_customers", "customer_id"),
    ("fct_orders", "restaurant_id", "dim_restaurants", "restaurant_id"),
    ("fct_order_items", "order_id", "fct_orders", "order_id"),
    ("fct_order_items", "menu_item_id", "dim_menu_items", "menu_item_id"),
    ("fct_deliveries", "order_id", "fct_orders", "order_id"),
    ("fct_deliveries", "courier_id", "dim_couriers", "courier_id"),
    ("fct_restaurant_daily", "restaurant_id", "dim_restaurants", "restaurant_id"),
    ("rpt_customer_30_day_average_spend", "customer_id", "dim_customers", "customer_id"),
    ("rpt_restaurant_daily_rank", "restaurant_id", "dim_restaurants", "restaurant_id"),
    ("rpt_courier_average_delivery_time", "courier_id", "dim_couriers", "courier_id"),
    ("rpt_menu_item_sales_momentum", "menu_item_id", "dim_menu_items", "menu_item_id"),
]

# Declared accepted values: (model, column, allowed values).
ACCEPTED_VALUES = [
    ("stg_menu_items", "category", ["appetizer", "main", "dessert", "drink", "side"]),
    ("stg_orders", "status", ["placed", "preparing", "delivered", "cancelled"]),
    ("stg_deliveries", "delivery_status", ["picked_up", "in_transit", "delivered", "failed"]),
]

STAGING_MODELS = ["stg_customers", "stg_restaurants", "stg_menu_items", "stg_orders",
                  "stg_order_items", "stg_deliveries"]


def _staging(pairs):
    return [p for p in pairs if p[0].startswith("stg_")]


def staging_unique_violations(models) -> DataFrame:
    """Duplicated values of the staging layer's declared unique columns."""
    return quality.union_all([
        quality.labelled(quality.check_unique(models.model(t), c), t, c)
        for t in STAGING_MODELS for c in UNIQUE[t]])


def staging_not_null_counts(models) -> DataFrame:
    """NULL rows of each staging not-null column, one scan per table."""
    counts = quality.union_all([quality.null_counts_long(models.model(t), t, NOT_NULL[t])
                                for t in STAGING_MODELS])
    return counts.withColumn("passed", F.col("null_rows") == 0)


def staging_accepted_value_violations(models) -> DataFrame:
    return quality.union_all([
        quality.labelled(quality.check_accepted_values(models.model(t), c, vals), t, c)
        for t, c, vals in ACCEPTED_VALUES])


def staging_relationship_violations(models) -> DataFrame:
    return quality.union_all([
        quality.labelled(quality.check_relationship(models.model(t), c, models.model(p), f), t, c)
        for t, c, p, f in _staging(RELATIONSHIPS)])


def _negative_amount() -> Column:
    return F.col("total_amount_usd") < 0


def _line_total_differs() -> Column:
    expected = F.round(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price_usd"), 2)
    return F.round("line_total_usd", 2) != expected


def _not_lasting() -> Column:
    return (F.col("delivery_status") == "delivered") & (F.col("delivery_duration_min") <= 0)


def check_order_amount(orders_fact: DataFrame) -> DataFrame:
    """Order fact rows with a negative amount (zero passes)."""
    return orders_fact.where(_negative_amount()).select("order_id", "total_amount_usd")


def check_line_total(order_items_fact: DataFrame) -> DataFrame:
    """Lines whose total differs from quantity times unit price at two decimals."""
    return (order_items_fact.where(_line_total_differs())
            .select("order_item_id", "quantity", "unit_price_usd", "line_total_usd"))


def check_delivery_duration(deliveries_fact: DataFrame) -> DataFrame:
    """Delivered deliveries lasting zero minutes or less."""
    return (deliveries_fact.where(_not_lasting())
            .select("delivery_id", "delivery_duration_min", "delivery_status"))


def check_top_performer(dim_restaurants: DataFrame, orders: DataFrame,
                        threshold: float = TOP_PERFORMER_THRESHOLD) -> DataFrame:
    """Restaurants whose stored flag disagrees with one recomputed from staged orders."""
    revenue = (orders.where(F.col("status") == "delivered").groupBy("restaurant_id")
               .agg(F.sum("total_amount_usd").alias("revenue")))
    expected = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(20,2)")) \
        >= F.lit(threshold).cast("decimal(20,2)")
    return (dim_restaurants.select("restaurant_id", "is_top_performer")
            .join(revenue, "restaurant_id", "left")
            .withColumn("expected", expected)
            .where(~F.col("is_top_performer").eqNullSafe(F.col("expected")))
            .select("restaurant_id", "is_top_performer", "expected"))


def _count_row(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "failures")


def row_check_failures() -> dict[str, dict[str, Column]]:
    """Per table, the checks that look at single rows, as aggregates over the table."""
    found: dict[str, dict[str, Column]] = {}
    for table, columns in NOT_NULL.items():
        found[table] = {f"not_null_{table}_{c}": F.count_if(F.col(c).isNull()) for c in columns}
    for table, c, values in ACCEPTED_VALUES:
        other = F.when(~F.col(c).isin(list(values)), F.col(c))
        found.setdefault(table, {})[f"accepted_values_{table}_{c}"] = F.count_distinct(other)
    for table, name, broken in (("fct_orders", "order_amount_not_negative", _negative_amount()),
                                ("fct_order_items", "line_total_matches_quantity_times_price", _line_total_differs()),
                                ("fct_deliveries", "delivered_duration_positive", _not_lasting())):
        found.setdefault(table, {})[name] = F.count_if(broken)
    return found


def quality_report(models) -> DataFrame:
    """Evaluate every declared check and business rule: one row per check.

    ``models`` gives each model by name (lazily built or read from written
    tables). ``failures`` counts the rows the check's violation query returns:
    duplicated values, NULL rows, orphaned child rows, values outside the
    list, or business-rule violations. All checks on single rows of a table share one scan of it.
    """
    parts = []
    for table, checks in row_check_failures().items():
        counts = models.model(table).agg(*[failures.cast("bigint").alias(name) for name, failures in checks.items()])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failures")) for name in checks]))))
    for table, columns in UNIQUE.items():
        for c in columns:
            parts.append(_count_row(quality.check_unique(models.model(table), c), table,
                                    f"unique_{table}_{c}"))
    for table, c, parent, field in RELATIONSHIPS:
        orphans = quality.check_relationship(models.model(table), c, models.model(parent), field)
        parts.append(orphans.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(f"relationships_{table}_{c}__{parent}_{field}").alias("check_name"),
            "failures"))
    parts.append(_count_row(check_top_performer(models.model("dim_restaurants"),
                                                models.model("stg_orders")),
                            "dim_restaurants", "top_performer_flag_matches"))
    report = quality.union_all(parts)
    return report.select("table_name", "check_name", F.col("failures").cast("bigint").alias("failures"),
                         (F.col("failures") == 0).alias("passed"))


DECLARED_CHECK_COUNT = (sum(len(v) for v in UNIQUE.values()) + sum(len(v) for v in NOT_NULL.values())
                        + len(RELATIONSHIPS) + len(ACCEPTED_VALUES) + 4)
