"""Predict delivery duration from distance, pickup time and restaurant.

A linear model over distance, the preparation time (pickup minus order time),
pickup hour and weekday (one-hot), and the restaurant as a smoothed mean of
its training durations (target encoding: one aggregate and one join, so the
feature count stays fixed however many restaurants there are). Spark ML fits
it distributed and deterministically.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_dir


def labelled_deliveries(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered rows with distance, pickup and a positive duration, plus order fields.

    An order id repeated in the orders table contributes its latest time.
    """
    order_fields = (orders.groupBy("order_id")
                    .agg(F.max("restaurant_id").alias("restaurant_id"), F.max("ordered_at").alias("ordered_at")))
    rows = (deliveries.where((F.col("delivery_status") == "delivered") & F.col("distance_km").isNotNull()
                             & F.col("picked_up_at").isNotNull() & (F.col("delivery_duration_min") > 0))
            .join(order_fields, "order_id", "left"))
    prep = (F.unix_micros(F.col("picked_up_at").cast("timestamp"))
            - F.unix_micros(F.col("ordered_at").cast("timestamp"))) / F.lit(60e6)
    return rows.select(
        "delivery_id", F.col("delivery_duration_min").alias("actual_min"),
        F.col("distance_km").cast("double").alias("distance"),
        F.coalesce(prep, F.lit(0.0)).alias("prep_min"),
        F.hour("picked_up_at").cast("string").alias("hour"),
        F.dayofweek("picked_up_at").cast("string").alias("weekday"),
        F.coalesce(F.col("restaurant_id"), F.lit("unknown")).alias("restaurant"))


SMOOTHING_ROWS = 20


def restaurant_encoding(train: DataFrame, overall: float) -> DataFrame:
    """Per restaurant: its mean training duration shrunk toward the overall mean."""
    return (train.groupBy("restaurant")
            .agg(F.sum("actual_min").alias("_s"), F.count(F.lit(1)).alias("_n"))
            .select("restaurant", ((F.col("_s") + F.lit(overall * SMOOTHING_ROWS))
                                   / (F.col("_n") + F.lit(SMOOTHING_ROWS))).alias("restaurant_mean")))


def with_encoding(rows: DataFrame, encoding: DataFrame, overall: float) -> DataFrame:
    return (rows.join(encoding, "restaurant", "left")
            .withColumn("restaurant_mean", F.coalesce("restaurant_mean", F.lit(overall)).cast("double")))


def duration_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=["hour", "weekday"], outputCols=["hour_i", "weekday_i"],
                        handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=["hour_i", "weekday_i"], outputCols=["hour_v", "weekday_v"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=["distance", "prep_min", "hour_v", "weekday_v", "restaurant_mean"],
                          outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="actual_min", regParam=0.01,
                          elasticNetParam=0.0, solver="normal")
    return Pipeline(stages=[idx, ohe, vec, lr])


def delivery_duration_model(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Fit on rows whose delivery id is not divisible by 10; score the rest.

    The labelled rows are checkpointed once (to the shared checkpoint folder),
    so the encoding, the indexers and the solver each read them instead of
    recomputing the delivery-to-order join.
    """
    shared_dir(deliveries.sparkSession)
    rows = labelled_deliveries(deliveries, orders).checkpoint(eager=True)
    is_test = (F.col("delivery_id").cast("bigint") % 10) == 0
    train = rows.where(~is_test)
    overall = train.agg(F.avg("actual_min")).first()[0] or 0.0
    encoding = restaurant_encoding(train, overall)
    model = duration_pipeline().fit(with_encoding(train, encoding, overall))
    return (model.transform(with_encoding(rows.where(is_test), encoding, overall))
            .select("delivery_id", F.col("actual_min").cast("bigint").alias("actual_min"),
                    F.col("prediction").cast("double").alias("predicted_min")))
