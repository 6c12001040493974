"""How busy couriers are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.intervals import interval_load


def courier_daily_load(deliveries: DataFrame) -> DataFrame:
    """Per courier and pickup date: deliveries, the most carried at once and since when, and minutes on the road.

    A delivery under way past midnight belongs wholly to the day of its pickup.
    """
    rides = (deliveries.where("courier_name IS NOT NULL AND delivered_at > picked_up_at")
             .select("courier_name", F.to_date("picked_up_at").alias("pickup_date"), "picked_up_at", "delivered_at"))
    return (interval_load(rides, ["courier_name", "pickup_date"], "picked_up_at", "delivered_at")
            .withColumnsRenamed({"intervals": "deliveries", "peak": "peak_deliveries"}))
