"""Plain DuckDB SQL statements of what the social queries return.

They run over ``raw_tweets`` registered as a view; DuckDB's upper-case is the
simple mapping with ß to ẞ, like ``simple_upper``.
"""

_MS = "TRY_CAST(timestamp_ms AS BIGINT)"

TWEETS = f"""
SELECT id_str AS tweet_id, {_MS} AS timestamp_ms, epoch_ms({_MS})::DATE AS tweet_date, lang,
       retweet_count, favorite_count, reply_count, "user".id_str AS user_id,
       "user".screen_name AS user_screen_name, "user".followers_count AS followers_count,
       "user".verified AS user_verified
FROM raw_tweets"""

HASHTAGS = """
SELECT tweet_id, lang, hashtag FROM (
  SELECT id_str AS tweet_id, lang, unnest(entities.hashtags).text AS hashtag FROM raw_tweets)
WHERE hashtag IS NOT NULL"""

HASHTAGS_TIMED = f"""
SELECT tweet_id, lang, hashtag, ts FROM (
  SELECT id_str AS tweet_id, lang, epoch_ms({_MS}) AS ts, unnest(entities.hashtags).text AS hashtag
  FROM raw_tweets)
WHERE hashtag IS NOT NULL"""

TWEETS_FLATTEN = TWEETS
HASHTAGS_EXPLODE = HASHTAGS

TOP_HASHTAGS_BY_LANG = f"""
WITH h AS ({HASHTAGS}),
uses AS (SELECT lang, upper(hashtag) AS hashtag, count(*) AS uses FROM h
         WHERE lang IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY lang ORDER BY uses DESC) AS r FROM uses)
SELECT upper(lang) AS lang, r::BIGINT AS rank_in_lang, hashtag, uses FROM ranked WHERE r <= 3
ORDER BY 1, 2, 3"""

HOURLY_RUNNING_TOTAL = f"""
WITH h AS (SELECT date_trunc('hour', epoch_ms({_MS})) AS tweet_hour_utc, count(*) AS tweets_in_hour
           FROM raw_tweets WHERE {_MS} IS NOT NULL GROUP BY 1)
SELECT tweet_hour_utc, tweet_hour_utc + INTERVAL 3 HOUR AS tweet_hour_kyiv, tweets_in_hour,
       sum(tweets_in_hour) OVER (ORDER BY tweet_hour_utc)::BIGINT AS running_total
FROM h ORDER BY tweet_hour_utc"""

LANG_DISTRIBUTION = """
WITH c AS (SELECT lang, count(*) AS tweet_count FROM raw_tweets GROUP BY lang)
SELECT lang, tweet_count,
       ((20000 * tweet_count + sum(tweet_count) OVER ()) // (2 * sum(tweet_count) OVER ())) / 100.0 AS pct
FROM c ORDER BY tweet_count DESC"""

TWEETS_MERGED = f"""
SELECT id_str AS tweet_id, max(epoch_ms({_MS})) AS posted_at, max(lang) AS lang, max("user".id_str) AS user_id,
       max(text) AS text, max(retweet_count) AS retweet_count, max(favorite_count) AS favorite_count,
       max(reply_count) AS reply_count, count(*) AS captures
FROM raw_tweets WHERE id_str IS NOT NULL GROUP BY id_str"""

TWEET_NULL_PROFILE = f"""
WITH t AS ({TWEETS})
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE tweet_id IS NULL) AS null_tweet_id,
       count(*) FILTER (WHERE timestamp_ms IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE tweet_date IS NULL) AS null_tweet_date,
       count(*) FILTER (WHERE lang IS NULL) AS null_lang,
       count(*) FILTER (WHERE retweet_count IS NULL) AS null_retweet_count,
       count(*) FILTER (WHERE favorite_count IS NULL) AS null_favorite_count,
       count(*) FILTER (WHERE reply_count IS NULL) AS null_reply_count,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       count(*) FILTER (WHERE user_screen_name IS NULL) AS null_user_screen_name,
       count(*) FILTER (WHERE followers_count IS NULL) AS null_followers_count,
       count(*) FILTER (WHERE user_verified IS NULL) AS null_user_verified
FROM t"""

TWEET_DUPLICATE_PROFILE = f"""
WITH t AS ({TWEETS})
SELECT count(*) AS total_rows, count(DISTINCT tweet_id) AS unique_tweet_ids,
       count(*) - count(DISTINCT tweet_id) AS duplicate_rows FROM t"""

HASHTAG_DUPLICATE_PAIR_PROFILE = f"""
WITH h AS ({HASHTAGS})
SELECT count(*) AS total_rows, count(DISTINCT tweet_id || '|' || hashtag) AS unique_pairs,
       count(*) - count(DISTINCT tweet_id || '|' || hashtag) AS duplicate_pairs FROM h"""

TWEET_NEGATIVE_VALUE_PROFILE = f"""
WITH t AS ({TWEETS})
SELECT count(*) FILTER (WHERE retweet_count < 0) AS negative_retweets,
       count(*) FILTER (WHERE favorite_count < 0) AS negative_favorites,
       count(*) FILTER (WHERE reply_count < 0) AS negative_replies,
       count(*) FILTER (WHERE followers_count < 0) AS negative_followers FROM t"""

TWEET_DATE_RANGE_PROFILE = f"""
WITH t AS ({TWEETS})
SELECT min(tweet_date) AS earliest_date, max(tweet_date) AS latest_date,
       count(*) FILTER (WHERE tweet_date IS NOT NULL AND tweet_date != DATE '2026-06-13')
           AS out_of_range_dates FROM t"""

TRENDING_HASHTAGS_BY_HOUR = f"""
WITH h AS ({HASHTAGS_TIMED}),
uses AS (SELECT date_trunc('hour', ts) AS hour, upper(hashtag) AS hashtag, count(*) AS uses
         FROM h WHERE ts IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY hour ORDER BY uses DESC) AS r,
                  uses / sum(uses) OVER (PARTITION BY hour) AS share FROM uses)
SELECT hour, r::INTEGER AS rank_in_hour, hashtag, uses, share::DOUBLE AS share FROM ranked WHERE r <= 5"""

HASHTAG_COOCCURRENCE = f"""
WITH s AS (SELECT DISTINCT tweet_id, upper(hashtag) AS tag FROM ({HASHTAGS}) WHERE tweet_id IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tweets
FROM s a JOIN s b ON a.tweet_id = b.tweet_id AND a.tag < b.tag
GROUP BY 1, 2"""

USER_ACTIVITY_SUMMARY = f"""
SELECT "user".id_str AS user_id, count(*) AS records, count(DISTINCT id_str) AS tweets,
       count(DISTINCT "user".screen_name) AS screen_names, max("user".followers_count) AS max_followers,
       min(epoch_ms({_MS})) AS first_seen, max(epoch_ms({_MS})) AS last_seen
FROM raw_tweets WHERE "user".id_str IS NOT NULL GROUP BY 1"""

SOCIAL_INGEST = f"""
SELECT 'tweets' AS table_name, count(*) AS "rows" FROM raw_tweets
UNION ALL
SELECT 'tweet_hashtags', count(*) FROM ({HASHTAGS})"""

HASHTAG_STREAM_COUNTS = f"""
SELECT upper(hashtag) AS hashtag, count(*) AS uses, max(ts) AS last_seen
FROM ({HASHTAGS_TIMED}) GROUP BY 1"""

TWEET_WINDOW_COUNTS = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, epoch_ms({_MS})) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, epoch_ms({_MS})) + INTERVAL 10 MINUTE AS window_end,
       lang, count(*) AS tweets, count(DISTINCT "user".id_str) AS distinct_users
FROM raw_tweets WHERE {_MS} IS NOT NULL GROUP BY 1, 2, 3"""
