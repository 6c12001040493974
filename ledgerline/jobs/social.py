"""Social jobs: each reads ``raw_tweets`` under ``root`` and returns a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import sketches
from ledgerline.plans.social import ingest, tweets
from ledgerline.session import apply_runtime_settings, run_dir
from ledgerline.sources import sinks
from ledgerline.sources.tables import RAW_SCHEMAS, read_table, table_path
from ledgerline.streaming import social as social_streams


def raw_tweets(spark: SparkSession, root: str) -> DataFrame:
    apply_runtime_settings(spark)
    return read_table(spark, root, "raw_tweets")


def tweets_flatten(spark, root) -> DataFrame:
    return tweets.tweets_flatten(raw_tweets(spark, root))


def tweets_merged(spark, root) -> DataFrame:
    return tweets.tweets_merged(raw_tweets(spark, root))


def hashtags_explode(spark, root) -> DataFrame:
    return tweets.hashtags_explode(raw_tweets(spark, root))


def top_hashtags_by_lang(spark, root, k: int = 3) -> DataFrame:
    return tweets.top_hashtags_by_lang(tweets.hashtags_explode(raw_tweets(spark, root)), k)


def hourly_running_total(spark, root, offset_hours: int = 3) -> DataFrame:
    return tweets.hourly_running_total(raw_tweets(spark, root), offset_hours)


def lang_distribution(spark, root) -> DataFrame:
    return tweets.lang_distribution(raw_tweets(spark, root))


def tweet_null_profile(spark, root) -> DataFrame:
    return tweets.tweet_null_profile(tweets_flatten(spark, root))


def tweet_duplicate_profile(spark, root) -> DataFrame:
    return tweets.tweet_duplicate_profile(tweets_flatten(spark, root))


def hashtag_duplicate_pair_profile(spark, root) -> DataFrame:
    return tweets.hashtag_duplicate_pair_profile(hashtags_explode(spark, root))


def tweet_negative_value_profile(spark, root) -> DataFrame:
    return tweets.tweet_negative_value_profile(tweets_flatten(spark, root))


def tweet_date_range_profile(spark, root, expected_date: str = "2026-06-13") -> DataFrame:
    return tweets.tweet_date_range_profile(tweets_flatten(spark, root), expected_date)


def trending_hashtags_by_hour(spark, root, k: int = 5) -> DataFrame:
    return tweets.trending_hashtags_by_hour(raw_tweets(spark, root), k)


def hashtag_cooccurrence(spark, root) -> DataFrame:
    return tweets.hashtag_cooccurrence(raw_tweets(spark, root))


def user_activity_summary(spark, root) -> DataFrame:
    return tweets.user_activity_summary(raw_tweets(spark, root))


def distinct_users_by_lang_approx(spark, root) -> DataFrame:
    """Estimated distinct authors per language from one mergeable sketch per group."""
    raw = raw_tweets(spark, root)
    return sketches.approx_distinct_by(raw, ["lang"], "user.id_str", "approx_users")


def follower_quantiles_by_lang_approx(spark, root) -> DataFrame:
    raw = raw_tweets(spark, root).select("lang", F.col("user.followers_count").alias("followers_count"))
    return sketches.approx_quantiles_by(raw, ["lang"], "followers_count",
                                        {"p50": 0.5, "p90": 0.9, "p99": 0.99}, dtype="bigint")


def social_ingest(spark, root, output_path: str | None = None, capture: str | None = None) -> DataFrame:
    """Write the flat tables under ``output_path`` (a fresh run folder by default).

    ``capture`` is a file or folder of newline-delimited JSON to load instead of the
    ``raw_tweets`` table under ``root``.
    """
    apply_runtime_settings(spark)
    output_path = output_path or run_dir(spark, "social")
    if capture:
        return ingest.social_ingest(spark, capture, output_path, "json", RAW_SCHEMAS["raw_tweets"])
    return ingest.social_ingest(spark, table_path(root, "raw_tweets"), output_path)


def hashtag_stream_counts(spark, root, trigger: str = "availableNow", base: str | None = None) -> DataFrame:
    """Stream the capture into running hashtag counts; return the count table.

    A run with the ``base`` folder of an earlier one resumes it.
    """
    apply_runtime_settings(spark)
    base = base or run_dir(spark, "hashtag-stream")
    social_streams.hashtag_stream_counts(spark, table_path(root, "raw_tweets"), f"{base}/counts",
                                         f"{base}/checkpoint", trigger)
    return sinks.read_keyed(spark, f"{base}/counts")


def tweet_window_counts_stream(spark, root, trigger: str = "availableNow", base: str | None = None) -> DataFrame:
    """Stream the capture into 10-minute window counts; return the window table.

    A run with the ``base`` folder of an earlier one resumes it.
    """
    apply_runtime_settings(spark)
    base = base or run_dir(spark, "window-stream")
    social_streams.tweet_window_counts_stream(spark, table_path(root, "raw_tweets"), f"{base}/ledger",
                                              f"{base}/windows", f"{base}/checkpoint", trigger)
    return sinks.read_keyed(spark, f"{base}/windows")


def tweet_lang_model(spark, root) -> DataFrame:
    from ledgerline.plans.social.lang_model import tweet_lang_model as fit_and_score
    return fit_and_score(raw_tweets(spark, root))


def mention_pagerank(spark, root) -> DataFrame:
    from ledgerline.plans.social.pagerank import mention_pagerank as rank_mentions
    return rank_mentions(spark, raw_tweets(spark, root))
