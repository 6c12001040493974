"""Learned models scored on their fixed held-out rows."""

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import marts, social
from ledgerline.plans.marts.prediction import labelled_deliveries
from ledgerline.plans.marts.models import MartsModels
from ledgerline.sources.tables import MARTS_RAW, read_tables


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_language_accuracy(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    out = social.tweet_lang_model(spark, root).cache()
    assert out.where(~F.col("tweet_id").endswith("0")).count() == 0
    total = out.count()
    assert total > 0 and out.where("lang = predicted_lang").count() >= 0.9 * total
    for r in out.groupBy("lang").agg(F.count(F.lit(1)).alias("n"),
                                      F.avg((F.col("lang") == F.col("predicted_lang")).cast("double")).alias("acc")
                                      ).collect():
        if r.n >= 50:
            assert r.acc >= 0.8
    again = social.tweet_lang_model(spark, root)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_delivery_model_beats_mean(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    out = marts.delivery_duration_model(spark, root)
    mae = out.agg(F.avg(F.abs(F.col("actual_min") - F.col("predicted_min")))).first()[0]
    m = MartsModels(read_tables(spark, root, MARTS_RAW))
    rows = labelled_deliveries(m.stg_deliveries, m.stg_orders)
    is_test = (F.col("delivery_id").cast("bigint") % 10) == 0
    mean = rows.where(~is_test).agg(F.avg("actual_min")).first()[0]
    base = rows.where(is_test).agg(F.avg(F.abs(F.col("actual_min") - F.lit(mean)))).first()[0]
    assert out.count() == rows.where(is_test).count()
    assert mae <= 0.8 * base


def test_segments_cover_every_customer(spark, sf01):
    out = marts.customer_segments_kmeans(spark, sf01)
    rows = out.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= set(range(5))
    again = {r.customer_id: r.segment for r in marts.customer_segments_kmeans(spark, sf01).collect()}
    assert again == {r.customer_id: r.segment for r in rows}
