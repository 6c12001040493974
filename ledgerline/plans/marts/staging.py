"""Staging layer: one cleaned, typed row per raw row.

Every id becomes decimal text, free text is cleaned (simple lower case, space
characters stripped, blanks to NULL) and doubles are narrowed to decimals from
their exact binary value. These are narrow projections: no shuffle, and the
scan reads only the columns used downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import round_half_away, to_cents
from ledgerline.functions.text import clean_text, surrogate_key


def standardize_text(df: DataFrame, columns) -> DataFrame:
    """Clean the given text columns in place."""
    return df.withColumns({c: clean_text(c) for c in columns})


def add_surrogate_key(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the MD5 hex digest of a natural key column (NULL hashes a fixed sentinel)."""
    return df.withColumn(name, surrogate_key(column))


def _id(c: str) -> F.Column:
    return F.col(c).cast("string")


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        _id("customer_id").alias("customer_id"),
        clean_text("first_name").alias("first_name"),
        clean_text("last_name").alias("last_name"),
        clean_text("email").alias("email"),
        clean_text("phone").alias("phone_number"),
        clean_text("city").alias("city"),
        F.col("signup_date"),
    )


def stg_restaurants(raw: DataFrame) -> DataFrame:
    return raw.select(
        _id("restaurant_id").alias("restaurant_id"),
        clean_text("name").alias("restaurant_name"),
        clean_text("cuisine_type").alias("cuisine_type"),
        clean_text("city").alias("city"),
        round_half_away("rating", 2, 3).alias("rating"),
        F.col("is_active"),
        F.col("opened_date"),
    )


def stg_menu_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        _id("menu_item_id").alias("menu_item_id"),
        _id("restaurant_id").alias("restaurant_id"),
        clean_text("item_name").alias("item_name"),
        clean_text("category").alias("category"),
        to_cents("price_usd").alias("price_usd"),
        F.col("is_available"),
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        _id("order_id").alias("order_id"),
        _id("customer_id").alias("customer_id"),
        _id("restaurant_id").alias("restaurant_id"),
        clean_text("status").alias("status"),
        clean_text("payment_method").alias("payment_method"),
        to_cents("total_amount_usd").alias("total_amount_usd"),
        F.col("order_timestamp").alias("ordered_at"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Line total is quantity times the *raw* price, narrowed afterwards."""
    return raw.select(
        _id("order_item_id").alias("order_item_id"),
        _id("order_id").alias("order_id"),
        _id("menu_item_id").alias("menu_item_id"),
        F.col("quantity"),
        to_cents("unit_price_usd").alias("unit_price_usd"),
        to_cents(F.col("quantity").cast("double") * F.col("unit_price_usd")).alias("line_total_usd"),
    )


def minutes_crossed(start: F.Column, end: F.Column) -> F.Column:
    """Minute boundaries crossed from start to end (10:00:59 -> 10:01:01 is 1)."""
    s = F.date_trunc("minute", start).cast("timestamp_ntz")
    e = F.date_trunc("minute", end).cast("timestamp_ntz")
    return F.timestamp_diff("MINUTE", s, e).cast("bigint")


def stg_deliveries(raw: DataFrame) -> DataFrame:
    """The courier key hashes the raw, uncleaned name, so spellings differ."""
    return raw.select(
        _id("delivery_id").alias("delivery_id"),
        _id("order_id").alias("order_id"),
        surrogate_key("courier_name").alias("courier_id"),
        clean_text("courier_name").alias("courier_name"),
        clean_text("courier_phone").alias("courier_phone_number"),
        clean_text("delivery_status").alias("delivery_status"),
        round_half_away("distance_km", 2, 6).alias("distance_km"),
        minutes_crossed(F.col("pickup_timestamp"), F.col("delivery_timestamp")).alias("delivery_duration_min"),
        F.col("pickup_timestamp").alias("picked_up_at"),
        F.col("delivery_timestamp").alias("delivered_at"),
    )


STAGING = {
    "stg_customers": ("raw_customers", stg_customers),
    "stg_restaurants": ("raw_restaurants", stg_restaurants),
    "stg_menu_items": ("raw_menu_items", stg_menu_items),
    "stg_orders": ("raw_orders", stg_orders),
    "stg_order_items": ("raw_order_items", stg_order_items),
    "stg_deliveries": ("raw_deliveries", stg_deliveries),
}


def stage_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six staging views from a dict of raw tables."""
    return {name: fn(raw[src]) for name, (src, fn) in STAGING.items()}
