"""Next events, overlapping intervals and forecasts: brute force on invented rows, and SQL on the tables."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import marts, social
from ledgerline.operators.intervals import interval_load
from ledgerline.plans.calls.recovery import missed_call_recovery
from ledgerline.plans.marts import expected_sql as marts_sql
from ledgerline.plans.marts.forecast import restaurant_demand_forecast
from ledgerline.plans.social import expected_sql as social_sql
from ledgerline.plans.social.tweets import lang_distribution
from ledgerline.sources.tables import RAW_SCHEMAS
from tests.helpers import compare_with_sql

START = dt.datetime(2026, 10, 1)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql", [
    
    (marts.courier_daily_load, marts_sql.COURIER_DAILY_LOAD), (social.tweets_merged, social_sql.TWEETS_MERGED)])
def test_against_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    compare_with_sql(job(spark, root), root, sql)


def test_next_completed_call(spark):
    """One busy number over several days, with ties, other spellings and phones without digits."""
    rng = random.Random(4)
    phones = ["+1 555 010 2000"] * 6 + ["(555) 010 2000", "555.010.2000", "555 010 2001", "unknown", None, "+44 555 010 2000"]
    rows = [(i, 1, START + dt.timedelta(minutes=30 * rng.randrange(400)), rng.choice(phones), rng.choice(["inbound", "outbound"]),
             rng.choice(["completed", "missed", "voicemail", "missed"])) for i in range(400)]
    number = lambda phone: "".join(c for c in phone or "" if c.isdigit())[-10:] if "44" not in (phone or "") else phone
    expected = []
    for i, _, at, phone, direction, status in rows:
        if direction == "inbound" and status != "completed":
            later = min(((t, j, d) for j, _, t, p, d, s in rows if s == "completed" and t > at and number(phone)
                         and number(p) == number(phone)), default=(None, None, None))
            expected.append((i, at, later[1], later[2], later[0] and (later[0] - at).total_seconds() / 60))
    got = missed_call_recovery(spark.createDataFrame(rows, RAW_SCHEMAS["support_calls"])).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_touching_and_nested_intervals(spark):
    at = lambda minute: START + dt.timedelta(minutes=minute)
    spans = {"touching": [(0, 10), (10, 20), (20, 25)], "nested": [(0, 60), (10, 20), (12, 18), (70, 80)],
             "repeated": [(5, 6)] * 3, "two peaks": [(0, 4), (3, 9), (20, 24), (21, 22)]}
    rng = random.Random(8)
    spans["random"] = [(a, a + rng.randrange(1, 40)) for a in (rng.randrange(300) for _ in range(60))]
    rows = [(key, at(a), at(b)) for key, found in spans.items() for a, b in found]
    got = interval_load(spark.createDataFrame(rows, "key string, a timestamp_ntz, b timestamp_ntz"), ["key"], "a", "b").collect()
    expected = set()
    for key, found in spans.items():
        active = [sum(a <= minute < b for a, b in found) for minute in range(400)]
        expected.add((key, len(found), max(active), at(active.index(max(active))), sum(n > 0 for n in active)))
    assert {tuple(r) for r in got} == expected


def test_language_share_rounds_exact_halves_up(spark):
    raw = spark.range(20_000).select(F.when(F.col("id") < 201, "en").otherwise("de").alias("lang"))
    assert {r["lang"]: r["pct"] for r in lang_distribution(raw).collect()} == {"en": 1.01, "de": 99.0}
    assert lang_distribution(raw.limit(0)).isEmpty()


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_forecast_beats_the_mean(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = marts.restaurant_demand_forecast(spark, root).collect()
    orders = marts.models(spark, root).raw["raw_orders"].where("order_timestamp IS NOT NULL")
    known = {r[0] for r in orders.where("order_timestamp < '2026-09-17'").select("restaurant_id").distinct().collect()}
    assert len(got) == 14 * len(known) and {r["restaurant_id"] for r in got} == known
    before = orders.where("order_timestamp >= '2026-07-01' AND order_timestamp < '2026-09-17'")
    mean = before.select("order_id", "restaurant_id", F.to_date("order_timestamp")).distinct().count() / len(known) / 78
    error = lambda guess: math.sqrt(sum((guess(r) - r["actual_orders"]) ** 2 for r in got) / len(got))
    assert all(r["predicted_orders"] >= 0 for r in got) and sum(r["actual_orders"] for r in got) >= 500
    assert error(lambda r: r["predicted_orders"]) <= 0.6 * error(lambda r: mean)
    assert sorted(got) == sorted(marts.restaurant_demand_forecast(spark, root).collect())


def test_forecast_finds_levels_and_weekdays(spark):
    """Two invented restaurants: one open on weekends only, one whose demand doubled five weeks ago."""
    start = dt.date(2026, 9, 17)
    orders, number = [], 0
    for age in range(1, 120):
        day = start - dt.timedelta(days=age)
        for restaurant, count in ((1, 40 if day.weekday() >= 5 else 0), (2, 20 if age <= 35 else 10)):
            for _ in range(count):
                number += 1
                orders.append((number, 1, restaurant, dt.datetime.combine(day, dt.time(12)), "placed", 1.0, None))
    orders.append((number + 1, 1, 3, dt.datetime(2026, 9, 20), "placed", 1.0, None))
    got = restaurant_demand_forecast(spark.createDataFrame(orders, RAW_SCHEMAS["raw_orders"]), start).collect()
    assert len(got) == 28
    for r in got:
        expected = (40 if r["order_date"].weekday() >= 5 else 0) if r["restaurant_id"] == 1 else 20
        assert abs(r["predicted_orders"] - expected) < 6, r
    empty = spark.createDataFrame([], RAW_SCHEMAS["raw_orders"])
    assert restaurant_demand_forecast(empty, start).isEmpty()
