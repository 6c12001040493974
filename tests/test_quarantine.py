"""The quarantine against its SQL statement, and the laws of the split."""

import pytest

from ledgerline.jobs import marts
from ledgerline.plans.marts import checks
from ledgerline.plans.marts import expected_sql as ref
from ledgerline.plans.marts.quarantine import quarantine
from ledgerline.session import run_dir
from tests.helpers import compare_with_sql


class Tables:
    def __init__(self, tables):
        self.tables = tables

    def model(self, name):
        return self.tables[name]


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_split_is_whole_and_kept_rows_pass(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    out = run_dir(spark, "test-quarantine")
    compare_with_sql(marts.marts_quarantine(spark, root, out), root, ref.MARTS_QUARANTINE)
    kept = Tables({t: spark.read.parquet(f"{out}/kept/{t}") for t in checks.STAGING_MODELS})
    assert checks.staging_unique_violations(kept).isEmpty()
    assert checks.staging_not_null_counts(kept).where("not passed").isEmpty()
    assert checks.staging_accepted_value_violations(kept).isEmpty()
    assert checks.staging_relationship_violations(kept).isEmpty()
    for table in checks.STAGING_MODELS:
        staged = marts.models(spark, root).model(table).distinct()
        held = spark.read.parquet(f"{out}/quarantined/{table}").drop("reasons")
        both = kept.model(table).unionByName(held)
        assert both.count() == staged.count() and both.exceptAll(staged).isEmpty()


def test_children_follow_their_parents(spark):
    """Two rows share restaurant 1, so both go, and with them its menu item and the order line of that item."""
    empty = {t: spark.createDataFrame([], s) for t, s in {
        "stg_customers": "customer_id string",
        "stg_deliveries": "delivery_id string, order_id string, delivery_status string"}.items()}
    tables = empty | {
        "stg_customers": spark.createDataFrame([("7",), ("7",)], "customer_id string"),
        "stg_restaurants": spark.createDataFrame([("1", True), ("1", False), ("2", True)],
                                                 "restaurant_id string, is_active boolean"),
        "stg_menu_items": spark.createDataFrame([("10", "1", "main"), ("20", "2", None)],
                                                "menu_item_id string, restaurant_id string, category string"),
        "stg_orders": spark.createDataFrame(
            [("5", "7", "2", "placed", "cash", "2026-01-01")],
            "order_id string, customer_id string, restaurant_id string, status string, payment_method string, "
            "ordered_at string"),
        "stg_order_items": spark.createDataFrame(
            [("50", "5", "10", 1), ("51", "5", "20", None), ("52", "5", "20", 2)],
            "order_item_id string, order_id string, menu_item_id string, quantity int")}
    out = run_dir(spark, "test-quarantine-chain")
    got = {tuple(r) for r in quarantine(spark, Tables(tables), f"{out}/kept", f"{out}/held").collect()}
    assert got == {("stg_restaurants", "1", "restaurant_id", "unique"),
                   ("stg_menu_items", "10", "restaurant_id", "relationships"),
                   ("stg_order_items", "50", "menu_item_id", "relationships"),
                   ("stg_order_items", "51", "quantity", "not_null")}
    assert [r[0] for r in spark.read.parquet(f"{out}/kept/stg_order_items").collect()] == ["52"]
