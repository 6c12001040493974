"""Source round trips: NDJSON capture, headed CSV export, telephony file folder."""

import datetime as dt
import os

from ledgerline.jobs import social
from ledgerline.plans.social import ingest, tweets
from ledgerline.session import run_dir
from ledgerline.sources.connectors import csv_scan, json_scan
from ledgerline.sources.tables import RAW_SCHEMAS, read_table
from tests.helpers import assert_same_rows


def test_ndjson_round_trip(spark, sf001):
    raw = read_table(spark, sf001, "raw_tweets")
    path = run_dir(spark, "test-ndjson")
    raw.write.json(path)
    inferred = json_scan(spark, path)
    assert "withheld_in_countries" in inferred.columns or raw.where("withheld_in_countries is not null").count() == 0
    assert_same_rows([tuple(r) for r in tweets.tweets_flatten(inferred).collect()],
                     [tuple(r) for r in tweets.tweets_flatten(raw).collect()])
    typed = json_scan(spark, path, RAW_SCHEMAS["raw_tweets"])
    assert typed.count() == raw.count()


def test_social_ingest_from_json(spark, sf001):
    raw = read_table(spark, sf001, "raw_tweets")
    src = run_dir(spark, "test-ingest-src")
    raw.write.json(src)
    out = run_dir(spark, "test-ingest-out")
    counts = {r.table_name: r.rows for r in ingest.social_ingest(spark, src, out, "json").collect()}
    assert counts == {"tweets": raw.count(), "tweet_hashtags": tweets.hashtags_explode(raw).count()}
    again = {r.table_name: r.rows for r in ingest.social_ingest(spark, src, out, "json").collect()}
    assert again == counts


def test_ingest_job_reads_a_json_capture(spark, sf001):
    raw = read_table(spark, sf001, "raw_tweets")
    src = run_dir(spark, "test-capture")
    raw.write.json(src)
    assert_same_rows([tuple(r) for r in social.social_ingest(spark, sf001, capture=src).collect()],
                     [tuple(r) for r in social.social_ingest(spark, sf001).collect()])


def test_csv_export(spark):
    folder = run_dir(spark, "test-csv")
    os.makedirs(folder)
    # a made-up export in the raw restaurants layout: CRLF endings, a quoted comma, a padded value
    text = ("restaurant_id,name,cuisine_type,city,rating,opened_date,is_active\r\n"
            '1,"Olive, Kitchen",  GREEK ,Athens,4.005,2020-01-02,True\r\n'
            "2,Noodle Bar,korean,Seoul,,2021-03-04,False\r\n")
    with open(os.path.join(folder, "raw_restaurants.csv"), "w", newline="") as fh:
        fh.write(text)
    df = csv_scan(spark, folder, RAW_SCHEMAS["raw_restaurants"])
    rows = df.orderBy("restaurant_id").collect()
    assert rows[0].name == "Olive, Kitchen" and rows[0].cuisine_type == "  GREEK "
    assert rows[0].is_active is True and rows[1].is_active is False and rows[1].rating is None
    assert rows[0].opened_date == dt.date(2020, 1, 2)
