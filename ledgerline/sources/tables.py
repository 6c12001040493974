"""Raw input tables: names, explicit schemas and a Parquet reader.

Each raw table is stored as ``<root>/<name>.parquet``. Reading with an explicit
schema skips footer-based inference and fails loudly when a column changes
type; Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS = {
    # Social
    "raw_tweets": (
        "id_str string, timestamp_ms string, text string, lang string, "
        "retweet_count bigint, favorite_count bigint, reply_count bigint, "
        "user struct<id_str: string, screen_name: string, followers_count: bigint, verified: boolean>, "
        "entities struct<hashtags: array<struct<text: string, indices: array<bigint>>>, "
        "user_mentions: array<struct<id_str: string, screen_name: string>>>, "
        "place struct<country_code: string, full_name: string>, "
        "withheld_in_countries array<string>"
    ),
    # Calls
    "employees": "employee_id bigint, full_name string, team string, role string, hire_date date",
    "support_calls": ("call_id bigint, employee_id bigint, call_time timestamp_ntz, phone string, "
                      "direction string, status string"),
    "call_files": "file_name string, modified_at timestamp_ntz, body string",
    # Marts
    "raw_customers": ("customer_id bigint, first_name string, last_name string, email string, "
                      "phone string, signup_date date, city string"),
    "raw_restaurants": ("restaurant_id bigint, name string, cuisine_type string, city string, "
                        "rating double, opened_date date, is_active boolean"),
    "raw_menu_items": ("menu_item_id bigint, restaurant_id bigint, item_name string, category string, "
                       "price_usd double, is_available boolean"),
    "raw_orders": ("order_id bigint, customer_id bigint, restaurant_id bigint, "
                   "order_timestamp timestamp_ntz, status string, total_amount_usd double, "
                   "payment_method string"),
    "raw_order_items": ("order_item_id bigint, order_id bigint, menu_item_id bigint, quantity int, "
                        "unit_price_usd double"),
    "raw_deliveries": ("delivery_id bigint, order_id bigint, courier_name string, courier_phone string, "
                       "pickup_timestamp timestamp_ntz, delivery_timestamp timestamp_ntz, "
                       "delivery_status string, distance_km double"),
}

MARTS_RAW = ("raw_customers", "raw_restaurants", "raw_menu_items", "raw_orders",
             "raw_order_items", "raw_deliveries")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema when known."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
