"""Flatten, unnest and analyse a raw tweet capture.

All times are UTC: the epoch-millisecond text becomes a 64-bit integer and
then an instant; hours and dates are taken in the session's UTC zone.
Record-level transforms are narrow (no shuffle); analyses shuffle only
partial aggregates, and every window runs over one row per hour, language or
tag, never over raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import simple_upper
from ledgerline.operators import quality

TWEET_COLUMNS = ["tweet_id", "timestamp_ms", "tweet_date", "lang", "retweet_count", "favorite_count",
                 "reply_count", "user_id", "user_screen_name", "followers_count", "user_verified"]


def epoch_ms(raw_ms: Column) -> Column:
    """Epoch-millisecond text as a 64-bit integer (NULL for NULL or non-numeric text)."""
    return raw_ms.try_cast("bigint")


def instant_utc(ms: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp without zone."""
    return F.timestamp_millis(ms).cast("timestamp_ntz")


def tweets_flatten(raw: DataFrame) -> DataFrame:
    """One typed row per raw record; author fields lifted out of ``user``."""
    ms = epoch_ms(F.col("timestamp_ms"))
    return raw.select(
        F.col("id_str").alias("tweet_id"),
        ms.alias("timestamp_ms"),
        F.to_date(F.timestamp_millis(ms)).alias("tweet_date"),
        "lang", "retweet_count", "favorite_count", "reply_count",
        F.col("user.id_str").alias("user_id"),
        F.col("user.screen_name").alias("user_screen_name"),
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.verified").alias("user_verified"),
    )


def hashtags_explode(raw: DataFrame, with_time: bool = False) -> DataFrame:
    """One row per hashtag element with non-NULL text: tweet_id, lang, hashtag.

    Only the ``text`` field of the nested list is read (nested column pruning
    reaches the scan). ``with_time`` adds the record's instant as ``ts``.
    """
    cols = [F.col("id_str").alias("tweet_id"), F.col("lang"),
            F.explode(F.col("entities.hashtags.text")).alias("hashtag")]
    if with_time:
        cols.append(instant_utc(epoch_ms(F.col("timestamp_ms"))).alias("ts"))
    return raw.select(*cols).where(F.col("hashtag").isNotNull())


def top_hashtags_by_lang(hashtags: DataFrame, k: int = 3) -> DataFrame:
    """Top-k case-insensitive tags per language, ties kept (1, 2, 3, 3)."""
    uses = (hashtags.where(F.col("lang").isNotNull())
            .groupBy("lang", simple_upper("hashtag").alias("hashtag"))
            .agg(F.count(F.lit(1)).alias("uses")))
    w = Window.partitionBy("lang").orderBy(F.col("uses").desc())
    ranked = uses.withColumn("rank_in_lang", F.rank().over(w)).where(F.col("rank_in_lang") <= k)
    return (ranked.select(simple_upper("lang").alias("lang"),
                          F.col("rank_in_lang").cast("bigint").alias("rank_in_lang"),
                          "hashtag", "uses")
            .orderBy("lang", "rank_in_lang", "hashtag"))


def hourly_running_total(raw: DataFrame, offset_hours: int = 3) -> DataFrame:
    """Records per UTC hour, the hour shifted by a fixed offset, and a running total."""
    ts = instant_utc(epoch_ms(F.col("timestamp_ms")))
    hourly = (raw.select(F.date_trunc("hour", ts).cast("timestamp_ntz").alias("tweet_hour_utc"))
              .where(F.col("tweet_hour_utc").isNotNull())
              .groupBy("tweet_hour_utc").agg(F.count(F.lit(1)).alias("tweets_in_hour")))
    w = Window.orderBy("tweet_hour_utc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hourly.select(
        "tweet_hour_utc",
        (F.col("tweet_hour_utc") + F.make_dt_interval(hours=F.lit(offset_hours))).alias("tweet_hour_kyiv"),
        "tweets_in_hour",
        F.sum("tweets_in_hour").over(w).alias("running_total"))
        .orderBy("tweet_hour_utc"))


def lang_distribution(raw: DataFrame) -> DataFrame:
    """Records per language code (NULL its own group) and their share of all records.

    The share is rounded from the exact quotient, in whole hundredths: 201 of 20,000 is 1.01 %.
    """
    counts = raw.groupBy("lang").agg(F.count(F.lit(1)).alias("tweet_count"))
    total = raw.agg(F.count(F.lit(1)).alias("n")).select(F.greatest("n", F.lit(1))).scalar()
    hundredths = F.call_function("div", F.col("tweet_count") * 20_000 + total, total * 2)
    return (counts.select("lang", "tweet_count", (hundredths.cast("double") / 100).alias("pct"))
            .orderBy(F.col("tweet_count").desc()))


def tweets_merged(raw: DataFrame) -> DataFrame:
    """One row per tweet id: how often it was captured and the greatest value of every field.

    Counts grow between captures, so the greatest is the latest; the order of the captures doesn't
    matter, and a tweet captured very often is merged before the shuffle.
    """
    fields = {"posted_at": instant_utc(epoch_ms(F.col("timestamp_ms"))), "lang": F.col("lang"),
              "user_id": F.col("user.id_str"), "text": F.col("text"), "retweet_count": F.col("retweet_count"),
              "favorite_count": F.col("favorite_count"), "reply_count": F.col("reply_count")}
    return (raw.where("id_str IS NOT NULL").groupBy(F.col("id_str").alias("tweet_id"))
            .agg(*[F.max(value).alias(name) for name, value in fields.items()], F.count(F.lit(1)).alias("captures")))


def tweet_null_profile(tweets: DataFrame) -> DataFrame:
    return quality.null_profile(tweets, TWEET_COLUMNS, names={"timestamp_ms": "null_timestamp"})


def tweet_duplicate_profile(tweets: DataFrame) -> DataFrame:
    return quality.duplicate_key_profile(tweets, "tweet_id", "unique_tweet_ids", "duplicate_rows")


def hashtag_duplicate_pair_profile(hashtags: DataFrame) -> DataFrame:
    return quality.duplicate_pair_profile(hashtags, "tweet_id", "hashtag", "|")


def tweet_negative_value_profile(tweets: DataFrame) -> DataFrame:
    return quality.negative_value_profile(tweets, {
        "negative_retweets": "retweet_count", "negative_favorites": "favorite_count",
        "negative_replies": "reply_count", "negative_followers": "followers_count"})


def tweet_date_range_profile(tweets: DataFrame, expected_date: str = "2026-06-13") -> DataFrame:
    return quality.date_range_profile(tweets, "tweet_date", expected_date)


def trending_hashtags_by_hour(raw: DataFrame, k: int = 5) -> DataFrame:
    """Top-k case-insensitive tags per UTC hour with their share of the hour's uses.

    Hour totals come from a separate aggregate (one row per hour) joined
    back, so the rank filter is the only window and Spark can cut each
    hour to its top rows inside every task before the shuffle.
    """
    tags = hashtags_explode(raw, with_time=True).where(F.col("ts").isNotNull()).select(
        F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"), simple_upper("hashtag").alias("hashtag"))
    uses = tags.groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("uses"))
    totals = uses.groupBy("hour").agg(F.sum("uses").alias("_hour_uses"))
    ranked = (uses.withColumn("rank_in_hour", F.rank().over(Window.partitionBy("hour")
                                                            .orderBy(F.col("uses").desc())))
              .where(F.col("rank_in_hour") <= k))
    return (ranked.join(totals, "hour")
            .select("hour", F.col("rank_in_hour").cast("int").alias("rank_in_hour"), "hashtag", "uses",
                    (F.col("uses") / F.col("_hour_uses")).cast("double").alias("share")))


def hashtag_cooccurrence(raw: DataFrame) -> DataFrame:
    """Distinct tweets carrying each unordered pair of different tags.

    Tags are gathered per tweet id (a set bounded by one tweet's text), the
    pairs of that set are generated in place, and pairs are counted with a
    partial aggregate; no join is needed.
    """
    tag_sets = (hashtags_explode(raw).where(F.col("tweet_id").isNotNull())
                .groupBy("tweet_id")
                .agg(F.array_sort(F.collect_set(simple_upper("hashtag"))).alias("tags")))
    pairs = F.expr(
        "flatten(transform(tags, (a, i) -> transform(slice(tags, i + 2, size(tags)), "
        "b -> named_struct('tag_a', a, 'tag_b', b))))")
    return (tag_sets.where(F.size("tags") > 1)
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("tweets")))


def user_activity_summary(raw: DataFrame) -> DataFrame:
    """Per author: records, distinct tweets and screen names, largest following, first/last time."""
    ts = instant_utc(epoch_ms(F.col("timestamp_ms")))
    return (raw.where(F.col("user.id_str").isNotNull())
            .groupBy(F.col("user.id_str").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("id_str").alias("tweets"),
                 F.count_distinct("user.screen_name").alias("screen_names"),
                 F.max("user.followers_count").alias("max_followers"),
                 F.min(ts).alias("first_seen"),
                 F.max(ts).alias("last_seen")))
