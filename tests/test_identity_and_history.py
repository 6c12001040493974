"""Customer identity and stored load profiles against brute force, and repairs of the order fact."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import marts
from ledgerline.operators import history
from ledgerline.operators.components import checkpointed, component_roots
from ledgerline.operators.differences import differing_keys
from ledgerline.plans.marts import incremental
from ledgerline.plans.marts.identity import customer_identity
from ledgerline.session import run_dir
from ledgerline.sources import sinks
from ledgerline.sources.tables import RAW_SCHEMAS
from tests.helpers import assert_same_rows


def test_long_chain_of_links(spark):
    """1,000 nodes in a row whose ids are in no order."""
    ids, steps = random.Random(3).sample(range(10**6), 1000), []
    stored = lambda df, label: steps.append(label) or checkpointed(df, label)
    roots = component_roots(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"), stored).collect()
    assert {tuple(r) for r in roots} == {(i, min(ids)) for i in ids}
    assert steps.count("roots") <= 12


def test_customer_identity(spark):
    """Invented accounts: shared values, placeholders, repeated rows and accounts without contacts."""
    rng = random.Random(6)
    rows = []
    for i in [*range(200), 5, 9]:
        email = rng.choice([f"{rng.randrange(90)}@x.example", f" {rng.randrange(90)}@X.example", "", None, "none@x.example"])
        phone = rng.choice([f"+1 555 01{rng.randrange(10000, 10090)}", f"555-01{rng.randrange(10000, 10090)}", "-", None, "000 000 0000"])
        rows.append((i, "A", "B", email, phone, None, None))
    got = customer_identity(spark.createDataFrame(rows, RAW_SCHEMAS["raw_customers"]), max_shared=6).collect()
    holders = defaultdict(set)
    for i, _, _, email, phone, *_ in rows:
        digits = "".join(c for c in phone or "" if c.isdigit())
        for value in ((email or "").strip().lower(), digits[1:] if len(digits) == 11 and digits[0] == "1" else digits):
            if value:
                holders[value].add(i)
    person = {i: i for i in range(200)}
    for _ in range(200):
        for group in holders.values():
            if len(group) <= 6:
                least = min(person[i] for i in group)
                person.update(dict.fromkeys(group, least))
    sizes = defaultdict(int)
    for p in person.values():
        sizes[p] += 1
    assert {tuple(r) for r in got} == {(i, p, sizes[p]) for i, p in person.items()}
    assert any(len(group) > 6 for group in holders.values())


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_week_profiles(spark, request, dataset):
    root, base = request.getfixturevalue(dataset), run_dir(spark, "test-history")
    for _ in range(2):  # loading the same days again changes nothing
        got = {(r["column_name"], r["period_end"]): r for r in marts.quality_history(spark, root, base=base).collect()}
    orders = [r for r in marts.models(spark, root).raw["raw_orders"].collect() if r["order_timestamp"]]
    days = {r["order_timestamp"].date() for r in orders}
    assert len(got) == len(days) * len(marts.PROFILED)
    for end in days:
        week = [r for r in orders if end - dt.timedelta(days=6) <= r["order_timestamp"].date() <= end]
        for column in marts.PROFILED:
            r, values = got[column, end], [row[column] for row in week if row[column] is not None]
            assert (r["rows"], r["null_rows"]) == (len(week), len(week) - len(values))
            assert abs(r["approx_distinct"] - len(set(values))) <= 0.05 * len(set(values))
            if column == "total_amount_usd" and values:
                below, upto = (sum(f(v) for v in values) for f in (lambda v: v < r["approx_median"], lambda v: v <= r["approx_median"]))
                assert upto > below and below - 0.01 * len(values) - 1 <= len(values) / 2 <= upto + 0.01 * len(values) + 1
            else:
                assert r["approx_median"] is None
    whole = {r["column_name"]: r for r in history.period_profile(spark, f"{base}/order_profiles", "2026-07-01", "2026-08-31").collect()}
    inside = [r for r in orders if dt.date(2026, 7, 1) <= r["order_timestamp"].date() <= dt.date(2026, 8, 31)]
    assert whole["status"]["rows"] == len(inside)


def test_differences_see_nulls_counts_and_order(spark):
    before = [(1, "a", None, 5), (2, None, "a", 5), (3, "x", "x", 1), (3, "x", "x", 1), (4, "g", "g", 7), (6, "p", "q", 2), (6, "q", "p", 2)]
    after = [(1, "a", None, 5), (2, "a", None, 5), (3, "x", "x", 1), (5, "n", "n", 9), (6, "q", "p", 2), (6, "p", "q", 2)]
    schema = "k int, a string, b string, v int"
    got = differing_keys(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), "k", "v").collect()
    assert {tuple(r) for r in got} == {(2, "edited", 1, 1, 0), (3, "edited", 2, 1, -1), (4, "gone", 1, 0, -7), (5, "missing", 0, 1, 9)}


def test_stopped_repair_is_completed(spark, sf001, monkeypatch):
    m = marts.models(spark, sf001)
    tables, path = (m.stg_orders, m.stg_order_items, m.stg_deliveries), run_dir(spark, "test-repair")
    number = F.col("order_id").cast("bigint")
    damaged = m.fct_orders.where(number % 7 != 0).withColumn("status", F.when(number % 5 == 0, "placed").otherwise(F.col("status")))
    sinks.create_keyed(damaged, path, sinks.bucket_of(["order_id"]))
    calls = []
    stage = sinks._stage

    def stopping(*args):  # stops when the surviving rows are about to be written
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return stage(*args)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(sinks, "_stage", stopping)
        incremental.fct_orders_repair(spark, *tables, path)
    assert not incremental.fct_orders_repair(spark, *tables, path).isEmpty()
    assert incremental.fct_orders_repair(spark, *tables, path).isEmpty()
    assert_same_rows([tuple(r) for r in sinks.read_keyed(spark, path).collect()], [tuple(r) for r in m.fct_orders.collect()])
