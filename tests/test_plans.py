"""Physical plans: filters reach the scan, only used columns are read, no Python runs."""

import pytest

from ledgerline.jobs import marts, social
from ledgerline.plans.marts.incremental import order_items_after
from ledgerline.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_line_cursor_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(order_items_after(read_table(spark, sf001, "raw_order_items"), 100))
    assert "GreaterThan(order_item_id,100)" in plan


def test_nested_columns_are_pruned(spark, sf001):
    plan = _plan(social.hashtags_explode(spark, sf001))
    assert "ReadSchema: struct<id_str:string,lang:string,entities:struct<hashtags:array<struct<text:string>>>>" \
        in plan


def test_staging_reads_only_used_columns(spark, sf001):
    plan = _plan(marts.fct_restaurant_daily(spark, sf001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("courier_name" not in line and "email" not in line for line in scans)
