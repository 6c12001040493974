"""Customer and menu analytics over the staged marts inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import sketches
from ledgerline.operators.ranking import count_below


def menu_item_pairs(order_items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Items bought together in one order, with support and lift.

    Each order's distinct item set is gathered once (bounded by one order's
    lines), its pairs are generated in place and counted with a partial
    aggregate; per-item order counts join back on the item keys.
    """
    baskets = (order_items.select("order_id", "menu_item_id").where(F.col("order_id").isNotNull())
               .groupBy("order_id").agg(F.array_sort(F.collect_set("menu_item_id")).alias("items")))
    pairs = F.expr("flatten(transform(items, (a, i) -> transform(slice(items, i + 2, size(items)), "
                   "b -> named_struct('item_a', a, 'item_b', b))))")
    together = (baskets.where(F.size("items") > 1).select(F.explode(pairs).alias("p"))
                .groupBy(F.col("p.item_a").alias("item_a"), F.col("p.item_b").alias("item_b"))
                .agg(F.count(F.lit(1)).alias("orders"))
                .where(F.col("orders") >= min_orders))
    per_item = baskets.select(F.explode("items").alias("item")).groupBy("item") \
        .agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count(F.lit(1))).scalar()     # orders with at least one line
    out = (together
           .join(per_item.select(F.col("item").alias("item_a"), F.col("n").alias("n_a")), "item_a")
           .join(per_item.select(F.col("item").alias("item_b"), F.col("n").alias("n_b")), "item_b"))
    return out.select(
        "item_a", "item_b", "orders",
        (F.col("orders") / total).cast("double").alias("support"),
        (F.col("orders").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b")))
        .alias("lift"))


def customer_rfm_scores(orders: DataFrame, as_of="2026-10-01") -> DataFrame:
    """Recency, frequency and monetary value of delivered orders with 1-5 scores.

    Scores count customers strictly below (or, for recency, above) each value,
    computed with ``count_below`` instead of a one-task global window.
    """
    as_of_date = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    rows = (orders.where((F.col("status") == "delivered") & F.col("customer_id").isNotNull()
                         & (F.col("ordered_at") < F.lit(as_of_date).cast("timestamp_ntz")))
            .distinct())
    per_customer = rows.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of_date), F.max(F.to_date("ordered_at"))).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount_usd").cast("decimal(20,2)").alias("monetary_usd"))
    scored = count_below(per_customer, "frequency", "_f_below")
    scored = count_below(scored, "monetary_usd", "_m_below")
    scored = count_below(scored.withColumn("_neg_recency", -F.col("recency_days")), "_neg_recency", "_r_above")
    n = per_customer.agg(F.count(F.lit(1))).scalar()

    def score(c):
        # a NULL value has no customer strictly below it
        return (F.lit(1) + F.floor(F.lit(5) * F.coalesce(F.col(c), F.lit(0)) / n)).cast("int")

    return scored.select("customer_id", "recency_days", "frequency", "monetary_usd",
                         score("_r_above").alias("r_score"), score("_f_below").alias("f_score"),
                         score("_m_below").alias("m_score"))


def cohort_retention_weekly(orders: DataFrame) -> DataFrame:
    """Share of each first-order-week cohort ordering again in each later week."""
    week = F.date_trunc("week", F.to_date("ordered_at")).cast("date")
    active = (orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull()
                           & ~F.col("status").eqNullSafe("cancelled"))
              .select("customer_id", week.alias("week")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(cohorts, "customer_id")
               .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
               .agg(F.count(F.lit(1)).alias("active_customers")))
    return (offsets.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention")))


def distinct_customers_per_restaurant(raw_orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per restaurant from one mergeable sketch each."""
    return sketches.approx_distinct_by(raw_orders, ["restaurant_id"], "customer_id", "approx_customers")


def order_amount_quantiles(raw_orders: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of order amounts per restaurant."""
    return sketches.approx_quantiles_by(raw_orders, ["restaurant_id"], "total_amount_usd",
                                        {"p50": 0.5, "p90": 0.9}, count_name="orders", dtype="double")
