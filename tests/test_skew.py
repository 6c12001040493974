"""Results stay exact when one key holds a third of all rows."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import marts
from ledgerline.plans.marts import expected_sql as ref
from ledgerline.session import run_dir
from ledgerline.sources.tables import MARTS_RAW, read_table
from tests.helpers import compare_with_sql


@pytest.fixture(scope="module")
def skewed_root(spark, sf01):
    """The sf0.01 marts tables, with extra orders that all go to restaurant 1 and customer 7."""
    root = run_dir(spark, "test-skew")
    for name in MARTS_RAW:
        df = read_table(spark, sf01, name)
        if name == "raw_orders":
            extra = (df.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
                     .withColumn("order_id", F.col("order_id") + F.col("copy") * F.lit(10 ** 9))
                     .withColumn("restaurant_id", F.lit(1).cast("bigint"))
                     .withColumn("customer_id", F.lit(7).cast("bigint"))
                     .drop("copy"))
            df = df.unionByName(extra)
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", ["dim_restaurants", "dim_customers", "fct_orders", "fct_restaurant_daily",
                                  "rpt_restaurant_daily_rank", "rpt_customer_30_day_average_spend",
                                  "rpt_daily_new_customers"])
def test_models_under_skew(spark, skewed_root, name):
    compare_with_sql(getattr(marts, name)(spark, skewed_root), skewed_root, ref.MODEL_SQL[name])


def test_rfm_under_skew(spark, skewed_root):
    compare_with_sql(marts.customer_rfm_scores(spark, skewed_root), skewed_root, ref.CUSTOMER_RFM_SCORES)
