"""Hand-computed cases for the rules that are easy to get wrong."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_text, simple_upper
from ledgerline.plans.marts import checks, dimensions, incremental, reports, staging
from ledgerline.plans.social import tweets
from ledgerline.session import path_exists, run_dir
from ledgerline.sources import sinks

D = Decimal


def test_hashtag_arrays(spark):
    schema = "id_str string, lang string, entities struct<hashtags: array<struct<text: string>>>"
    raw = spark.createDataFrame([
        ("1", "en", None),                              # no entities
        ("2", "en", {"hashtags": None}),                # NULL list
        ("3", "en", {"hashtags": []}),                  # empty list
        ("4", "en", {"hashtags": [{"text": None}]}),    # NULL text
        ("5", "en", {"hashtags": [{"text": "a"}, {"text": "a"}]}),
    ], schema)
    got = sorted((r.tweet_id, r.hashtag) for r in tweets.hashtags_explode(raw).collect())
    assert got == [("5", "a"), ("5", "a")]


def test_clean_text(spark):
    df = spark.createDataFrame([(" Ab ",), ("  ",), (None,), ("İSTANBUL",), ("　X ",)], "s string")
    assert [r[0] for r in df.select(clean_text("s")).collect()] == ["ab", None, None, "istanbul", "x"]


def test_simple_upper_keeps_one_char_per_char(spark):
    df = spark.createDataFrame([("straße",), ("ﬀ",), ("ᾳ",)], "s string")
    assert [r[0] for r in df.select(simple_upper("s")).collect()] == ["STRAẞE", "ﬀ", "ᾼ"]


def test_line_total_uses_raw_price_and_check_flags_it(spark):
    raw = spark.createDataFrame([(1, 1, 1, 3, 1.004)], "order_item_id long, order_id long, menu_item_id long, "
                                                       "quantity int, unit_price_usd double")
    line = staging.stg_order_items(raw).first()
    assert (line.unit_price_usd, line.line_total_usd) == (D("1.00"), D("3.01"))
    fact = staging.stg_order_items(raw).withColumn("customer_id", F.lit(None))
    assert checks.check_line_total(fact).count() == 1


def test_minute_boundaries(spark):
    raw = spark.createDataFrame(
        [(1, 1, "Kim", "1", dt.datetime(2026, 1, 1, 10, 0, 59), dt.datetime(2026, 1, 1, 10, 1, 1), "delivered", 1.005)],
        "delivery_id long, order_id long, courier_name string, courier_phone string, "
        "pickup_timestamp timestamp_ntz, delivery_timestamp timestamp_ntz, delivery_status string, distance_km double")
    row = staging.stg_deliveries(raw).first()
    assert row.delivery_duration_min == 1 and row.distance_km == D("1.00")


def test_courier_spellings(spark):
    raw = spark.createDataFrame(
        [(1, 1, "Kim", "2", None, None, "failed", 1.0), (2, 2, "kim ", "9", None, None, "delivered", 3.0)],
        "delivery_id long, order_id long, courier_name string, courier_phone string, "
        "pickup_timestamp timestamp_ntz, delivery_timestamp timestamp_ntz, delivery_status string, distance_km double")
    dim = dimensions.dim_couriers(staging.stg_deliveries(raw))
    rows = dim.collect()
    assert len(rows) == 2 and {r.courier_name for r in rows} == {"kim"}
    assert {r.courier_id for r in rows} == {r[0] for r in spark.createDataFrame(
        [("Kim",), ("kim ",)], "n string").select(F.md5("n")).collect()}
    assert checks.quality.check_unique(dim, "courier_name").count() == 1


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id string, customer_id string, restaurant_id string, status string, "
                                       "payment_method string, total_amount_usd decimal(10,2), ordered_at timestamp_ntz")


def test_top_performer_threshold(spark):
    t = dt.datetime(2026, 7, 1, 12)
    rest = spark.createDataFrame([(str(i), f"r{i}", "x", "c", D("4.00"), True, dt.date(2020, 1, 1)) for i in (1, 2, 3)],
                                 "restaurant_id string, restaurant_name string, cuisine_type string, city string, "
                                 "rating decimal(3,2), is_active boolean, opened_date date")
    orders = _orders(spark, [("1", "c", "1", "delivered", "card", D("2499.99"), t),
                             ("2", "c", "2", "delivered", "card", D("2500.00"), t),
                             ("3", "c", "1", "cancelled", "card", D("10.00"), t)])
    got = {r.restaurant_id: r.is_top_performer for r in dimensions.dim_restaurants(rest, orders).collect()}
    assert got == {"1": False, "2": True, "3": False}


def test_courier_difference_from_overall(spark):
    rows = [("1", "o", "a", "delivered", 10, D("1.00"), dt.datetime(2026, 7, 1, 9)),
            ("2", "o", "a", "delivered", 20, D("1.00"), dt.datetime(2026, 7, 1, 10)),
            ("3", "o", "b", "delivered", 60, D("1.00"), dt.datetime(2026, 7, 1, 11))]
    df = spark.createDataFrame(rows, "delivery_id string, order_id string, courier_id string, delivery_status string, "
                                     "delivery_duration_min long, distance_km decimal(6,2), delivered_at timestamp_ntz")
    got = {r.courier_id: r.difference_from_overall_average_min
           for r in reports.rpt_courier_average_delivery_time(df).collect()}
    assert got == {"a": -15.0, "b": 30.0}


def test_top_hashtags_ties(spark):
    rows = [("t", "en", tag) for tag, n in [("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 1)] for _ in range(n)]
    df = spark.createDataFrame(rows, "tweet_id string, lang string, hashtag string")
    got = [(r.rank_in_lang, r.hashtag) for r in tweets.top_hashtags_by_lang(df).collect()]
    assert got == [(1, "A"), (2, "B"), (3, "C"), (3, "D")]


def test_rolling_average_counts_order_days(spark):
    orders = spark.createDataFrame([("c", D("10.00"), dt.date(2025, 1, 1)), ("c", D("30.00"), dt.date(2026, 1, 1))],
                                   "customer_id string, total_amount_usd decimal(10,2), order_date date")
    got = [r.rolling_30_day_average_spend_usd for r in
           reports.rpt_customer_30_day_average_spend(orders).orderBy("order_date").collect()]
    assert got == [10.0, 20.0]


def test_momentum_lags(spark):
    days = [dt.datetime(2026, 7, d, 12) for d in (1, 2, 3, 5)]
    lines = spark.createDataFrame([("m", D(v), t) for v, t in zip(["20", "30", "0", "5"], days)],
                                  "menu_item_id string, line_total_usd decimal(10,2), ordered_at timestamp_ntz")
    out = reports.rpt_menu_item_sales_momentum(lines).orderBy("order_date").collect()
    assert [r.daily_sales_growth_rate for r in out] == [20.0, 0.5, -1.0, None]
    assert [r.previous_day_sales_usd for r in out] == [D("0"), D("20"), D("30"), D("0")]


def test_duplicate_key_profile(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    from ledgerline.operators.quality import duplicate_key_profile
    assert tuple(duplicate_key_profile(df, "k").first()) == (3, 1, 2)


def test_bounded_upsert_keeps_unmatched_rows_in_window(spark):
    path = run_dir(spark, "test-bounded")
    day = dt.date(2026, 9, 25)
    target = spark.createDataFrame([("r1", day, D("5.00")), ("r2", day, D("7.00"))],
                                   "restaurant_id string, revenue_date date, daily_revenue_usd decimal(20,2)")
    sinks.create_keyed(target, path, sinks.date_part("revenue_date"))
    batch = spark.createDataFrame([("r1", day, D("9.00"))], target.schema)
    sinks.bounded_upsert(spark, batch, path, ["restaurant_id", "revenue_date"], sinks.date_part("revenue_date"),
                         F.col("revenue_date") >= F.lit(dt.date(2026, 9, 23)))
    got = sorted(tuple(r) for r in sinks.read_keyed(spark, path).collect())
    assert got == [("r1", day, D("9.00")), ("r2", day, D("7.00"))]


def test_untouched_partitions_are_not_rewritten(spark):
    path = run_dir(spark, "test-untouched")
    rows = [(str(i), i) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v int")
    sinks.create_keyed(df, path, sinks.bucket_of(["k"], 8))
    import glob
    import os
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/_part=*/*.parquet")}
    sinks.keyed_upsert(spark, spark.createDataFrame([("7", 70)], df.schema), path, ["k"], sinks.bucket_of(["k"]))
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/_part=*/*.parquet")}
    changed_dirs = {os.path.dirname(f) for f in set(before) ^ set(after)}
    assert len(changed_dirs) == 1
    assert dict(sinks.read_keyed(spark, path).collect())["7"] == 70


def test_schema_change_is_refused(spark):
    path = run_dir(spark, "test-schema")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    sinks.create_keyed(df, path, sinks.bucket_of(["k"]))
    with pytest.raises(sinks.SchemaChangeError):
        sinks.keyed_upsert(spark, spark.createDataFrame([("a", 1)], "k string, v long"), path, ["k"],
                           sinks.bucket_of(["k"]))


def _item_rows(spark, ids):
    t = dt.datetime(2026, 7, 1, 12)
    items = spark.createDataFrame([(i, 1, 5, 1, 1.0) for i in ids],
                                  "order_item_id long, order_id long, menu_item_id long, quantity int, "
                                  "unit_price_usd double")
    orders = _orders(spark, [("1", "c", "r", "delivered", "card", D("1.00"), t)])
    menu = spark.createDataFrame([("5", "r", "x", "main", D("1.00"), True)],
                                 "menu_item_id string, restaurant_id string, item_name string, category string, "
                                 "price_usd decimal(10,2), is_available boolean")
    return items, orders, menu


def test_order_item_cursor_is_numeric(spark):
    path = run_dir(spark, "test-items")
    incremental.fct_order_items_incremental(spark, *_item_rows(spark, [8, 9]), path)
    out = incremental.fct_order_items_incremental(spark, *_item_rows(spark, [8, 9, 10]), path)
    assert sorted(int(r.order_item_id) for r in out.collect()) == [8, 9, 10]
    again = incremental.fct_order_items_incremental(spark, *_item_rows(spark, [8, 9, 10]), path)
    assert again.count() == 3
    # the cursor is kept beside the table, so later runs do not scan it
    assert spark.read.parquet(f"{path}/{incremental.CURSOR_DIR}").first()["value"] == 10


def test_lookback_restarts_running_total(spark):
    path = run_dir(spark, "test-lookback")
    rows = [(str(d), "c", "r", "delivered", "card", D("10.00"), dt.datetime(2026, 1, d, 12)) for d in range(1, 11)]
    orders = _orders(spark, rows)
    full = incremental.fct_daily_revenue_incremental(spark, orders, path, "2026-01-10")
    assert [r.running_total_revenue_usd for r in full.orderBy("revenue_date").collect()] == \
        [D(10 * i) for i in range(1, 11)]
    inc = incremental.fct_daily_revenue_incremental(spark, orders, path, "2026-01-10")
    assert [int(r.running_total_revenue_usd) for r in inc.orderBy("revenue_date").collect()] == \
        [10, 20, 10, 20, 30, 40, 50, 60, 70, 80]
    carry = incremental.fct_daily_revenue_incremental(spark, orders, path, "2026-01-10", carry_forward=True)
    assert [int(r.running_total_revenue_usd) for r in carry.orderBy("revenue_date").collect()] == \
        [10 * i for i in range(1, 11)]


def test_full_refresh_recovers_late_orders(spark):
    path = run_dir(spark, "test-orders")
    t = dt.datetime(2026, 7, 1, 12)
    empty_items = spark.createDataFrame([], "order_item_id string, order_id string, menu_item_id string, "
                                            "quantity int, unit_price_usd decimal(10,2), line_total_usd decimal(10,2)")
    empty_del = spark.createDataFrame([], "delivery_id string, order_id string, courier_id string, "
                                          "courier_name string, courier_phone_number string, delivery_status string, "
                                          "distance_km decimal(6,2), delivery_duration_min long, "
                                          "picked_up_at timestamp_ntz, delivered_at timestamp_ntz")
    first = _orders(spark, [("1", "c", "r", "delivered", "card", D("1.00"), t)])
    incremental.fct_orders_incremental(spark, first, empty_items, empty_del, path)
    late = _orders(spark, [("1", "c", "r", "delivered", "card", D("1.00"), t),
                           ("2", "c", "r", "delivered", "card", D("2.00"), t - dt.timedelta(hours=1))])
    assert incremental.fct_orders_incremental(spark, late, empty_items, empty_del, path).count() == 1
    rebuilt = incremental.fct_orders_incremental(spark, late, empty_items, empty_del, path, full_refresh=True)
    assert rebuilt.count() == 2
    assert path_exists(spark, path)
