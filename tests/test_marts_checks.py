"""Declared checks: the staging checks and business rules against DuckDB, and
the full quality report on clean and deliberately damaged input."""

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import marts
from ledgerline.plans.marts import checks
from ledgerline.plans.marts import expected_sql as ref
from ledgerline.plans.marts.models import MartsModels
from ledgerline.sources.tables import MARTS_RAW, read_tables
from tests.helpers import compare_with_sql

CASES = {
    "check_unique": ref.STAGING_UNIQUE_VIOLATIONS,
    "check_not_null": ref.STAGING_NOT_NULL_COUNTS,
    "check_accepted_values": ref.STAGING_ACCEPTED_VALUE_VIOLATIONS,
    "check_relationships": ref.STAGING_RELATIONSHIP_VIOLATIONS,
    "check_order_amount": ref.NEGATIVE_ORDER_AMOUNTS,
    "check_line_total": ref.LINE_TOTAL_MISMATCHES,
    "check_delivery_duration": ref.NON_POSITIVE_DELIVERED_DURATIONS,
    "check_top_performer": ref.TOP_PERFORMER_MISMATCHES,
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_check_matches_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    compare_with_sql(getattr(marts, name)(spark, root), root, CASES[name])


def test_not_null_has_sixteen_rows(spark, sf001):
    assert marts.check_not_null(spark, sf001).count() == 16


def test_quality_report_has_every_check(spark, sf001):
    report = marts.quality_report(spark, sf001)
    rows = report.collect()
    assert len(rows) == checks.DECLARED_CHECK_COUNT == 113
    assert len({(r.table_name, r.check_name) for r in rows}) == 113
    assert all(r.passed == (r.failures == 0) for r in rows)


def test_each_check_kind_catches_planted_damage(spark, sf001):
    raw = read_tables(spark, sf001, MARTS_RAW)
    # damage made up for the test: a repeated customer, an orphaned order,
    # an unknown status, and a negative amount
    cust = raw["raw_customers"]
    raw["raw_customers"] = cust.unionByName(cust.limit(1))
    orders = raw["raw_orders"]
    bad = orders.limit(1).withColumn("order_id", F.lit(10 ** 12)) \
        .withColumn("customer_id", F.lit(-7)).withColumn("status", F.lit("Lost")) \
        .withColumn("total_amount_usd", F.lit(-5.0))
    raw["raw_orders"] = orders.unionByName(bad)
    m = MartsModels(raw)
    report = {r.check_name: r.failures for r in checks.quality_report(m).collect()}
    assert report["unique_stg_customers_customer_id"] >= 1
    assert report["relationships_stg_orders_customer_id__stg_customers_customer_id"] >= 1
    assert report["accepted_values_stg_orders_status"] >= 1
    assert report["order_amount_not_negative"] >= 1
