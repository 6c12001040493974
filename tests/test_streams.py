"""Streams: every result equals the same aggregate over the whole table, when
records arrive out of order in several files and the stream is restarted."""

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import marts, social
from ledgerline.plans.marts import expected_sql as marts_ref
from ledgerline.plans.social import expected_sql as social_ref
from ledgerline.session import run_dir
from ledgerline.sources import sinks
from ledgerline.sources.tables import read_table
from ledgerline.streaming import marts as marts_streams
from ledgerline.streaming import social as social_streams
from tests.helpers import compare_with_sql


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_registered_streams_match_sql(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    compare_with_sql(social.hashtag_stream_counts(spark, root), root, social_ref.HASHTAG_STREAM_COUNTS)
    compare_with_sql(social.tweet_window_counts_stream(spark, root), root, social_ref.TWEET_WINDOW_COUNTS)
    compare_with_sql(marts.restaurant_revenue_stream(spark, root), root, marts_ref.RESTAURANT_REVENUE_STREAM)
    compare_with_sql(marts.order_tracking_stream(spark, root), root, marts_ref.ORDER_TRACKING)


@pytest.mark.parametrize("module,name", [(social, "hashtag_stream_counts"), (social, "tweet_window_counts_stream"),
                                         (marts, "restaurant_revenue_stream"), (marts, "order_tracking_stream")])
def test_stream_job_resumes_in_its_folder(spark, sf001, module, name):
    base = run_dir(spark, f"test-resumed-{name}")
    job = getattr(module, name)
    first = sorted(map(str, job(spark, sf001, base=base).collect()))
    assert first and sorted(map(str, job(spark, sf001, base=base).collect())) == first
    batches = spark.read.text(f"{base}/checkpoint/commits").select("_metadata.file_name").distinct()
    assert batches.count() == 1  # the second run found nothing new


def _two_starts(spark, root, table, run):
    """Stream half the files, restart from the checkpoint with the rest added."""
    base = run_dir(spark, f"test-{table}")
    df = read_table(spark, root, table).withColumn("_k", F.floor(F.rand(11) * 4))
    for k in (0, 1):
        df.where(F.col("_k") == k).drop("_k").write.parquet(f"{base}/in/part={k}")
    run(base)
    for k in (2, 3):
        df.where(F.col("_k") == k).drop("_k").write.parquet(f"{base}/in/part={k}")
    # repeat rows arrive again in a later file
    df.where(F.col("_k") == 0).drop("_k").write.parquet(f"{base}/in/part=9")
    run(base)
    run(base)
    return base


def test_window_counts_restart(spark, sf01):
    def run(base):
        social_streams.tweet_window_counts_stream(spark, f"{base}/in", f"{base}/ledger", f"{base}/out",
                                                  f"{base}/ck", max_files_per_trigger=1)
    base = _two_starts(spark, sf01, "raw_tweets", run)
    got = sinks.read_keyed(spark, f"{base}/out")
    # the repeated file counts again (records are not deduplicated), so compare per-window
    # distinct authors exactly and tweets against the file set
    inputs = spark.read.parquet(f"{base}/in")
    expected = social_streams.window_counts(social_streams.window_contributions(inputs, 0))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_hashtag_counts_restart(spark, sf01):
    def run(base):
        social_streams.hashtag_stream_counts(spark, f"{base}/in", f"{base}/out", f"{base}/ck",
                                             max_files_per_trigger=1)
    base = _two_starts(spark, sf01, "raw_tweets", run)
    got = {r.hashtag: (r.uses, r.last_seen) for r in sinks.read_keyed(spark, f"{base}/out").collect()}
    from ledgerline.functions.text import simple_upper
    from ledgerline.plans.social.tweets import hashtags_explode
    inputs = spark.read.parquet(f"{base}/in")
    expected = {r.hashtag: (r.uses, r.last_seen) for r in
                hashtags_explode(inputs, with_time=True).groupBy(simple_upper("hashtag").alias("hashtag"))
                .agg(F.count(F.lit(1)).alias("uses"), F.max("ts").alias("last_seen")).collect()}
    assert got == expected


def test_restaurant_stream_restart_drops_repeats(spark, sf01):
    def run(base):
        marts_streams.restaurant_revenue_stream(spark, f"{base}/in", f"{base}/ledger", f"{base}/out",
                                                f"{base}/ck", max_files_per_trigger=1)
    base = _two_starts(spark, sf01, "raw_orders", run)
    compare_with_sql(sinks.read_keyed(spark, f"{base}/out"), sf01, marts_ref.RESTAURANT_REVENUE_STREAM)


def test_caller_sessions_restart_with_late_calls(spark, sf01):
    from ledgerline.plans.calls import expected_sql as calls_ref
    from ledgerline.streaming import calls as call_streams

    def run(base):
        call_streams.repeat_caller_sessions_stream(spark, f"{base}/in", f"{base}/store", f"{base}/out",
                                                   f"{base}/ck", max_files_per_trigger=1)
    base = _two_starts(spark, sf01, "support_calls", run)
    compare_with_sql(sinks.read_keyed(spark, f"{base}/out"), sf01, calls_ref.REPEAT_CALLER_SESSIONS)


@pytest.mark.parametrize("first,second", [("raw_orders", "raw_deliveries"), ("raw_deliveries", "raw_orders")])
def test_tracking_takes_orders_and_deliveries_in_any_order(spark, sf01, first, second):
    base = run_dir(spark, "test-tracking")
    halves = {}
    for table in (first, second):
        rows = read_table(spark, sf01, table)
        halves[table] = rows.randomSplit([0.5, 0.5], 3)
        rows.limit(0).write.parquet(f"{base}/{table}/part=0")
    for n, arrived in enumerate([(first, 0), (second, 0), (second, 1), (first, 1)], 1):
        table, half = arrived
        halves[table][half].write.parquet(f"{base}/{table}/part={n}")
        marts_streams.order_tracking_stream(spark, f"{base}/raw_orders", f"{base}/raw_deliveries", f"{base}/state",
                                            f"{base}/checkpoint")
    compare_with_sql(marts_streams.read_tracking(spark, f"{base}/state"), sf01, marts_ref.ORDER_TRACKING)


def test_tracking_counts_a_repeated_batch_once(spark, sf001):
    path = f"{run_dir(spark, 'test-tracking-again')}/state"
    orders, deliveries = (read_table(spark, sf001, t) for t in ("raw_orders", "raw_deliveries"))
    events = marts_streams.tracking_events(orders, deliveries)
    early = F.coalesce(F.pmod("order_id", F.lit(3)) == 0, F.lit(False)) & F.col("is_order")
    marts_streams.apply_tracking_batch(spark, events.where(early), 0, path)
    # the second batch stops when half of the orders are written, and runs again
    marts_streams.apply_tracking_batch(spark, events.where(~early & (F.col("order_id") % 2 == 0)), 1, path)
    for _ in range(2):
        marts_streams.apply_tracking_batch(spark, events.where(~early), 1, path)
    compare_with_sql(marts_streams.read_tracking(spark, path), sf001, marts_ref.ORDER_TRACKING)
