"""Social queries against their DuckDB statements, plus the approximate ones
against exact answers and their stated error bounds."""

import math

import pytest

from ledgerline.jobs import social
from ledgerline.plans.social import expected_sql as ref
from tests.helpers import compare_with_sql, duckdb_rows

CASES = {
    "tweets_flatten": (ref.TWEETS_FLATTEN, None),
    "hashtags_explode": (ref.HASHTAGS_EXPLODE, None),
    "top_hashtags_by_lang": (ref.TOP_HASHTAGS_BY_LANG, ["lang", "rank_in_lang"]),
    "hourly_running_total": (ref.HOURLY_RUNNING_TOTAL, ["tweet_hour_utc"]),
    "lang_distribution": (ref.LANG_DISTRIBUTION, ["tweet_count"]),
    "tweet_null_profile": (ref.TWEET_NULL_PROFILE, None),
    "tweet_duplicate_profile": (ref.TWEET_DUPLICATE_PROFILE, None),
    "hashtag_duplicate_pair_profile": (ref.HASHTAG_DUPLICATE_PAIR_PROFILE, None),
    "tweet_negative_value_profile": (ref.TWEET_NEGATIVE_VALUE_PROFILE, None),
    "tweet_date_range_profile": (ref.TWEET_DATE_RANGE_PROFILE, None),
    "trending_hashtags_by_hour": (ref.TRENDING_HASHTAGS_BY_HOUR, None),
    "hashtag_cooccurrence": (ref.HASHTAG_COOCCURRENCE, None),
    "user_activity_summary": (ref.USER_ACTIVITY_SUMMARY, None),
    "social_ingest": (ref.SOCIAL_INGEST, None),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_social_matches_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    sql, order = CASES[name]
    compare_with_sql(getattr(social, name)(spark, root), root, sql,
                     ordered=order is not None, sort_cols=order)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_distinct_users_within_bounds(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = {r.lang: r.approx_users for r in social.distinct_users_by_lang_approx(spark, root).collect()}
    _, exact = duckdb_rows(root, 'SELECT lang, count(DISTINCT "user".id_str) FROM raw_tweets GROUP BY 1')
    assert len(got) == len(exact)
    for lang, n in exact:
        if n < 100:
            assert got[lang] == n
        else:
            assert abs(got[lang] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_follower_quantiles_rank_error(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = {r.lang: r for r in social.follower_quantiles_by_lang_approx(spark, root).collect()}
    _, rows = duckdb_rows(root, 'SELECT lang, list("user".followers_count ORDER BY "user".followers_count) '
                                'FROM raw_tweets WHERE "user".followers_count IS NOT NULL GROUP BY 1')
    assert len(got) == len(rows)
    for lang, values in rows:
        n = len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = getattr(got[lang], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
