"""Marts analytics against DuckDB statements and stated error bounds."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import marts
from ledgerline.operators.ranking import count_below
from ledgerline.plans.marts import expected_sql as ref
from tests.helpers import compare_with_sql, duckdb_rows

CASES = {
    "menu_item_pairs": ref.MENU_ITEM_PAIRS,
    "customer_rfm_scores": ref.CUSTOMER_RFM_SCORES,
    "cohort_retention_weekly": ref.COHORT_RETENTION_WEEKLY,
    "market_revenue_cube": ref.MARKET_REVENUE_CUBE,
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_analytics_match_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    compare_with_sql(getattr(marts, name)(spark, root), root, CASES[name])


def test_count_below_against_brute_force(spark):
    values = [5, 3, 3, None, 9, 1, 3, 9, 0, -2]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.below for r in count_below(df, "v", "below", partitions=3).collect()}
    for i, v in enumerate(values):
        expected = None if v is None else sum(1 for w in values if w is not None and w < v)
        assert got[i] == expected


def test_count_below_without_shuffle_reuse(spark):
    """Ranks and offsets agree although ranges are sampled and no shuffle is shared."""
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(60000).select(F.pmod(F.xxhash64("id"), F.lit(40000)).alias("v"))
        rows = count_below(df, "v", "below", partitions=7).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    values = sorted(r.v for r in rows)
    assert len(values) == 60000
    assert all(r.below == bisect.bisect_left(values, r.v) for r in rows)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_distinct_customers_within_bounds(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = {r.restaurant_id: r.approx_customers
           for r in marts.distinct_customers_per_restaurant_approx(spark, root).collect()}
    _, exact = duckdb_rows(root, "SELECT restaurant_id, count(DISTINCT customer_id) FROM raw_orders GROUP BY 1")
    assert len(got) == len(exact)
    for key, n in exact:
        assert got[key] == n if n < 100 else abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_order_amount_quantiles_rank_error(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = {r.restaurant_id: r for r in marts.order_amount_quantiles_approx(spark, root).collect()}
    _, rows = duckdb_rows(root, "SELECT restaurant_id, list(total_amount_usd ORDER BY total_amount_usd) "
                                "FROM raw_orders WHERE total_amount_usd IS NOT NULL GROUP BY 1")
    assert len(got) == len(rows)
    for key, values in rows:
        n = len(values)
        assert got[key].orders == n
        for q, name in [(0.5, "p50"), (0.9, "p90")]:
            ranks = [i + 1 for i, x in enumerate(values) if x == getattr(got[key], name)]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


def test_pairs_on_hand_made_baskets(spark):
    rows = [(1, 10), (1, 11), (1, 11), (2, 10), (2, 11), (2, 12), (3, 12)]
    items = spark.createDataFrame([(i, o, m) for i, (o, m) in enumerate(rows)],
                                  "order_item_id long, order_id long, menu_item_id long")
    from ledgerline.plans.marts.analytics import menu_item_pairs
    out = [tuple(r) for r in menu_item_pairs(items, 2).collect()]
    # N = 3 orders; n(10) = n(11) = 2; pair (10, 11) in two orders
    assert out == [(10, 11, 2, 2 / 3, 2 * 3 / (2 * 2))]
