"""PageRank against a dense power iteration computed in the test."""

import numpy as np
import pytest

from ledgerline.jobs import social
from ledgerline.plans.social.pagerank import pagerank
from tests.helpers import duckdb_rows


def dense_pagerank(nodes, edges, d=0.85, tol=1e-12):
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[index[s]] += 1
    r = np.full(n, 1.0 / n)
    while True:
        nxt = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for s, t in edges:
            nxt[index[t]] += d * r[index[s]] / out[index[s]]
        if np.abs(nxt - r).sum() < tol:
            return {v: nxt[index[v]] for v in nodes}
        r = nxt


def test_small_graph(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]  # e has no out-edges
    edges.append(("d", "e"))
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.user_id: r for r in pagerank(spark, df).collect()}
    expected = dense_pagerank(sorted({v for e in edges for v in e}), edges)
    for v, rank in expected.items():
        assert abs(got[v].rank - rank) < 1e-9
    assert got["a"].in_degree == 2 and got["a"].out_degree == 2 and got["e"].out_degree == 0


def test_ranks_that_still_move_are_refused(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    with pytest.raises(RuntimeError, match="after 2 iterations"):
        pagerank(spark, df, max_iterations=2)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_mentions_match_dense(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, edges = duckdb_rows(root, """
        SELECT DISTINCT src, dst FROM (
          SELECT "user".id_str AS src, unnest(entities.user_mentions).id_str AS dst FROM raw_tweets)
        WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst""")
    nodes = sorted({v for e in edges for v in e})
    expected = dense_pagerank(nodes, edges)
    got = {r.user_id: r.rank for r in social.mention_pagerank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - expected[v]) for v in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9
