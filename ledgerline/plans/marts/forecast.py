"""Daily orders of every restaurant, forecast two weeks ahead.

A forecast is a restaurant's level times its weekday factor. The level is the mean of its daily orders,
in which a day counts half as much as one ``half_life`` days later. The weekday factor comes
from its orders of the last weeks, drawn towards that of all restaurants by ``pull`` orders, so that a
small restaurant doesn't follow chance. Which half-life and pull forecast best is measured on the last
two weeks before the forecast begins.

All restaurants are forecast at once: one aggregate over their days, and no loop over restaurants.
Weights are whole numbers, so their sums, and with them the forecasts, are the same in every run.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_dir

HORIZON_DAYS = 14
HALF_LIVES = (7, 21, 63, 365)
PULLS = (50, 500, 50_000)
#: Whole weeks from which weekday factors are taken.
WEEKS = 8
#: A restaurant is taken to be open for so many days at least.
LEAST_DAYS = 14
FULL_WEIGHT = 1 << 30


def daily_demand(orders: DataFrame) -> DataFrame:
    """Distinct orders per restaurant and date, whatever their status."""
    return (orders.where("order_timestamp IS NOT NULL AND restaurant_id IS NOT NULL")
            .select("restaurant_id", F.to_date("order_timestamp").alias("order_date"), "order_id").distinct()
            .groupBy("restaurant_id", "order_date").agg(F.count("order_id").alias("orders")))


def _weight(age: Column, half_life: int) -> Column:
    return F.round(F.pow(F.lit(0.5), age / half_life) * FULL_WEIGHT).cast("bigint")


def forecasts(demand: DataFrame, start: dt.date) -> DataFrame:
    """Per restaurant with orders before ``start`` and each day from then: a forecast for every half-life and pull.

    They are in one array, ``predicted``, in the order of ``HALF_LIVES`` and then ``PULLS``.
    """
    age = F.date_diff(F.lit(start), "order_date")
    recent = [F.coalesce(F.sum(F.when((age <= 7 * WEEKS) & (F.weekday("order_date") == day), F.col("orders"))), F.lit(0))
              for day in range(7)]
    past = demand.where(F.col("order_date") < F.lit(start))
    history = past.groupBy("restaurant_id").agg(
        F.greatest(F.max(age), F.lit(LEAST_DAYS)).alias("days"), F.array(*recent).alias("recent"),
        F.array(*[F.sum(F.col("orders") * _weight(age, h)) for h in HALF_LIVES]).alias("weighted"))
    everyone = past.agg(F.array(*recent)).first()[0]
    share = F.array(*[F.lit(float(n) / sum(everyone) if sum(everyone) else 1 / 7) for n in everyone])
    # the weights of days 1 to n in the past are a geometric series
    levels = []
    for k, half_life in enumerate(HALF_LIVES):
        ratio = 0.5 ** (1 / half_life)
        whole = FULL_WEIGHT * ratio * (1 - F.pow(F.lit(ratio), "days")) / (1 - ratio)
        levels.append(F.col("weighted")[k] / whole)
    own = F.aggregate("recent", F.lit(0).cast("bigint"), lambda total, n: total + n)
    day = F.weekday("order_date")
    factors = [7 * (F.col("recent")[day] + pull * share[day]) / (own + pull) for pull in PULLS]
    days = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=HORIZON_DAYS - 1))))
    return (history.withColumn("order_date", days)
            .select("restaurant_id", "order_date", F.array(*[a * b for a, b in product(levels, factors)]).alias("predicted")))


def with_actual(predicted: DataFrame, demand: DataFrame) -> DataFrame:
    return (predicted.join(demand, ["restaurant_id", "order_date"], "left")
            .withColumn("actual_orders", F.coalesce("orders", F.lit(0))).drop("orders"))


def best_choice(demand: DataFrame, start: dt.date) -> int:
    """Which forecast came nearest in the weeks before ``start``, made from what was known before them."""
    trial = start - dt.timedelta(days=HORIZON_DAYS)
    scored = with_actual(forecasts(demand, trial), demand.where(F.col("order_date") < F.lit(start)))
    errors = scored.agg(*[F.avg(F.pow(F.col("predicted")[k] - F.col("actual_orders"), F.lit(2)))
                          for k in range(len(HALF_LIVES) * len(PULLS))]).first()
    return min(range(len(errors)), key=lambda k: (round(errors[k] or 0.0, 9), k))


def restaurant_demand_forecast(orders: DataFrame, start: dt.date) -> DataFrame:
    """Forecast and actual orders per restaurant for the two weeks from ``start``, learned from the days before."""
    shared_dir(orders.sparkSession)
    demand = daily_demand(orders).checkpoint(eager=True)
    chosen = F.col("predicted")[best_choice(demand, start)]
    return with_actual(forecasts(demand, start), demand).select(
        "restaurant_id", "order_date", F.col("actual_orders"), chosen.alias("predicted_orders"))
