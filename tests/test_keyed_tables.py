"""Keyed tables: what an upsert rewrites, who writes a large day, and replay after a crash."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.session import run_dir
from ledgerline.sources import sinks


def _files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/_part=*/*.parquet")}


def test_new_keys_leave_existing_files_alone(spark):
    path = run_dir(spark, "test-append")
    sinks.create_keyed(spark.range(500).withColumn("v", F.lit(1)), path, sinks.bucket_of(["id"]))
    before = _files(path)
    new = spark.range(500, 900).withColumn("v", F.lit(2))
    for replay in (False, True):
        sinks.keyed_upsert(spark, new, path, ["id"], sinks.bucket_of(["id"]))
        got = dict(sinks.read_keyed(spark, path).collect())
        assert got == {i: 1 if i < 500 else 2 for i in range(900)}
        assert sinks.read_keyed(spark, path).count() == 900
        if not replay:
            assert before.items() <= _files(path).items()


def test_large_day_has_several_writers(spark):
    path = run_dir(spark, "test-large-day")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 100000, 1, 8).select("id", F.lit(dt.date(2026, 9, 1)).alias("day"))
        sinks.create_keyed(rows, path, sinks.date_part("day"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(_files(path)) > 1
    assert sinks.read_keyed(spark, path).distinct().count() == 100000


@pytest.mark.parametrize("step", ["_bytes_under", "json"])
def test_crashed_first_load_is_replayed(spark, monkeypatch, step):
    path = run_dir(spark, "test-crash")
    batch = spark.range(100).withColumn("v", F.lit(1))
    with monkeypatch.context() as patched:
        patched.setattr(sinks, step, None)  # the load fails when it gets there
        with pytest.raises((TypeError, AttributeError)):
            sinks.keyed_upsert(spark, batch, path, ["id"], sinks.bucket_of(["id"]))
    assert not sinks.keyed_exists(spark, path)
    sinks.keyed_upsert(spark, batch, path, ["id"], sinks.bucket_of(["id"]))
    assert sorted(sinks.read_keyed(spark, path).collect()) == [(i, 1) for i in range(100)]


def test_files_that_cannot_hold_the_keys_are_not_read(spark, capsys):
    path = run_dir(spark, "test-bounds")
    sinks.create_keyed(spark.range(1000).withColumn("v", F.lit(1)), path, sinks.bucket_of(["id"]))
    bounds = sinks._within_bounds(spark.range(5000, 5100), ["id"])
    sinks.read_keyed(spark, path).where(bounds).explain()
    assert "GreaterThanOrEqual(id,5000)" in capsys.readouterr().out
    sinks.keyed_upsert(spark, spark.range(5000, 5100).withColumn("v", F.lit(2)), path, ["id"], sinks.bucket_of(["id"]))
    assert sinks.read_keyed(spark, path).count() == 1100


def test_small_files_are_merged(spark, monkeypatch):
    monkeypatch.setattr(sinks, "MOST_FILES", 6)
    path = run_dir(spark, "test-merge")
    for load in range(12):
        rows = spark.range(load * 50, load * 50 + 50, 1, 1).withColumn("v", F.lit(load))
        sinks.keyed_upsert(spark, rows, path, ["id"], sinks.bucket_of(["id"]))
    assert len(_files(path)) <= 4 * 8
    assert dict(sinks.read_keyed(spark, path).collect()) == {i: i // 50 for i in range(600)}


def test_only_touched_partitions_are_read(spark):
    path = run_dir(spark, "test-parts")
    days = spark.range(300).select("id", F.date_add(F.lit(dt.date(2026, 9, 1)), (F.col("id") % 30).cast("int")).alias("day"))
    sinks.create_keyed(days, path, sinks.date_part("day"))
    near = sinks.read_parts_of(spark, path, days.where("id < 3"))
    assert near.select("day").distinct().count() == 3 and near.count() == 30


def test_an_outgrown_table_gets_more_buckets(spark, monkeypatch):
    path = run_dir(spark, "test-outgrown")
    layout = sinks.bucket_of(["id"])
    rows = lambda low, high, value: spark.range(low, high).select("id", F.lit(value).alias("v"))
    sinks.keyed_upsert(spark, rows(0, 100, "a"), path, ["id"], layout)
    assert sinks.read_layout(spark, path).buckets == sinks.MIN_BUCKETS
    monkeypatch.setattr(sinks, "BUCKET_TARGET_BYTES", 100)
    write = sinks._write_layout
    monkeypatch.setattr(sinks, "_write_layout", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # stops after the copy, before it counts
        sinks.keyed_upsert(spark, rows(50, 150, "b"), path, ["id"], layout)
    assert {r.v for r in sinks.read_keyed(spark, path).collect()} == {"a"}
    monkeypatch.setattr(sinks, "_write_layout", write)
    expected = {i: "a" if i < 50 else "b" for i in range(150)}
    for _ in range(2):
        sinks.keyed_upsert(spark, rows(50, 150, "b"), path, ["id"], layout)
        got = sinks.read_keyed(spark, path).collect()
        assert len(got) == 150 and {r.id: r.v for r in got} == expected
    assert sinks.read_layout(spark, path).buckets > sinks.MIN_BUCKETS
    near = sinks.read_parts_of(spark, path, spark.range(3, 4))
    assert 3 in {r.id for r in near.collect()} and near.count() < 150
    sinks.create_keyed(rows(0, 5, "c"), path, layout)  # a full rebuild starts afresh
    assert sinks.read_keyed(spark, path).count() == 5
