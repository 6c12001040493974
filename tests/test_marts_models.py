"""Every marts model and insight against its DuckDB statement, on two data sets."""

import pytest

from ledgerline.jobs import marts
from ledgerline.plans.marts import expected_sql as ref
from tests.helpers import compare_with_sql

MODELS = list(ref.MODEL_SQL)

INSIGHTS = {
    "top_restaurants": (ref.TOP_RESTAURANTS, ["total_revenue_usd", "restaurant_id"]),
    "daily_leaders": (ref.DAILY_LEADERS, ["revenue_date"]),
    "courier_performance": (ref.COURIER_PERFORMANCE, ["average_delivery_duration_min"]),
    "latest_customer_spend": (ref.LATEST_CUSTOMER_SPEND, None),
    "rising_menu_items": (ref.RISING_MENU_ITEMS, ["order_date"]),
    "acquisition_curve": (ref.ACQUISITION_CURVE, ["signup_date"]),
    "revenue_trend": (ref.REVENUE_TREND, ["revenue_date"]),
}


@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_model_matches_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    df = getattr(marts, name)(spark, root)
    compare_with_sql(df, root, ref.MODEL_SQL[name])


@pytest.mark.parametrize("name", list(INSIGHTS))
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_insight_matches_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    sql, order = INSIGHTS[name]
    df = getattr(marts, name)(spark, root)
    compare_with_sql(df, root, sql, ordered=order is not None, sort_cols=order)
