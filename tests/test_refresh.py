"""The star-schema refresh over several runs."""

from pyspark.sql import functions as F

from ledgerline.plans.marts.models import MartsModels
from ledgerline.plans.marts.refresh import marts_refresh, refresh_models
from ledgerline.session import run_dir
from ledgerline.sources.tables import MARTS_RAW, read_tables
from tests.helpers import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_runs_then_full_rebuild(spark, sf001):
    raw = read_tables(spark, sf001, MARTS_RAW)
    early = dict(raw)
    cut = F.lit("2026-09-24 00:00:00").cast("timestamp_ntz")
    # the first run sees only orders before the cut, holding back every 13th id as a late arrival
    early["raw_orders"] = raw["raw_orders"].where((F.col("order_timestamp") < cut) & (F.col("order_id") % 13 != 0))
    root = run_dir(spark, "test-refresh")
    first = marts_refresh(spark, early, root, "2026-09-30")
    assert first.count() == 113
    # staging is open to SQL under its own names
    assert spark.table("stg_orders").count() == MartsModels(early).stg_orders.count()
    marts_refresh(spark, raw, root, "2026-09-30")
    fresh = MartsModels(raw)
    out = refresh_models(spark, raw, root, "2026-09-30")
    orders_after = out.read("fct_orders")
    # late orders at or before the cursor are still missing after an incremental run
    assert orders_after.count() < fresh.fct_orders.count()
    rebuilt = refresh_models(spark, raw, root, "2026-09-30", full_refresh=True)
    for name in ("fct_orders", "fct_order_items", "fct_deliveries", "fct_daily_revenue",
                 "fct_restaurant_daily", "dim_customers", "rpt_daily_new_customers"):
        assert_same_rows(_rows(rebuilt.read(name)), _rows(fresh.model(name)))
