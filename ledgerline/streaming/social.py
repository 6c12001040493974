"""Streams over the tweet capture: running hashtag counts and windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import simple_upper
from ledgerline.plans.social.tweets import epoch_ms, hashtags_explode, instant_utc
from ledgerline.sources import sinks
from ledgerline.sources.tables import RAW_SCHEMAS
from ledgerline.streaming.runner import file_stream, run_foreach_batch

WINDOW_MINUTES = 10


def hashtag_stream_counts(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                          trigger: str = "availableNow", max_files_per_trigger: int | None = None,
                          wait: bool = True):
    """Running uses and latest time per case-insensitive hashtag, kept in a table.

    A streaming aggregation keeps one small state row per tag in the
    checkpointed state store; each micro-batch's updated tags are upserted into
    ``output_path``. A replayed batch emits the same values, so the upsert is
    idempotent and a restart neither loses nor double-counts a record.
    """
    stream = file_stream(spark, source, RAW_SCHEMAS["raw_tweets"], max_files_per_trigger)
    counts = (hashtags_explode(stream, with_time=True)
              .groupBy(simple_upper("hashtag").alias("hashtag"))
              .agg(F.count(F.lit(1)).alias("uses"), F.max("ts").alias("last_seen")))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        sinks.keyed_upsert(spark, batch, output_path, ["hashtag"], sinks.bucket_of(["hashtag"]))

    return run_foreach_batch(counts, apply, checkpoint, trigger, output_mode="update", wait=wait)


def window_contributions(batch: DataFrame, epoch_id: int) -> DataFrame:
    """Per epoch: records per 10-minute window, language and author."""
    ts = instant_utc(epoch_ms(F.col("timestamp_ms")))
    window_start = F.window(ts, f"{WINDOW_MINUTES} minutes").start.cast("timestamp_ntz")
    return (batch.where(ts.isNotNull())
            .groupBy(window_start.alias("window_start"), F.col("lang"),
                     F.col("user.id_str").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("records"))
            .withColumn("epoch", F.lit(epoch_id).cast("bigint")))


def window_counts(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("window_start", "lang")
            .agg(F.sum("records").cast("bigint").alias("tweets"),
                 F.count_distinct("user_id").alias("distinct_users"))
            .select("window_start",
                    (F.col("window_start") + F.make_dt_interval(mins=F.lit(WINDOW_MINUTES))).alias("window_end"),
                    "lang", "tweets", "distinct_users"))


def tweet_window_counts_stream(spark: SparkSession, source: str, ledger_path: str, output_path: str,
                               checkpoint: str, trigger: str = "availableNow",
                               max_files_per_trigger: int | None = None, wait: bool = True):
    """Tweets and exact distinct authors per 10-minute window and language.

    Exact distinct counts are not a streaming aggregate, so each micro-batch
    writes its (window, lang, author) contributions, keyed by epoch, to a
    ledger table partitioned by window day; the windows it touched are then
    recomputed from the ledger and upserted. Late records simply update their
    window; a replayed epoch rewrites its own ledger rows.
    """
    stream = file_stream(spark, source, RAW_SCHEMAS["raw_tweets"], max_files_per_trigger)
    ledger_keys = ["window_start", "lang", "user_id", "epoch"]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        contrib = window_contributions(batch, epoch_id)
        sinks.keyed_upsert(spark, contrib, ledger_path, ledger_keys, sinks.date_part("window_start"),
                           null_safe=True)
        touched = contrib.select("window_start", "lang").distinct()
        ledger = sinks.read_parts_of(spark, ledger_path, touched)
        cond = (ledger.window_start == touched.window_start) & ledger.lang.eqNullSafe(touched.lang)
        fresh = window_counts(ledger.join(touched, cond, "left_semi"))
        sinks.keyed_upsert(spark, fresh, output_path, ["window_start", "lang"],
                           sinks.date_part("window_start"), null_safe=True)

    return run_foreach_batch(stream, apply, checkpoint, trigger, wait=wait)
