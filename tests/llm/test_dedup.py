"""Deduplication operators against brute-force versions on small invented rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, line_dedup, near_duplicates, repeated_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = 1 << 63


def test_exact_dedup(spark, docs, rows):
    index = exact_dedup.new_index(spark)
    got = exact_dedup.dedup_batch(docs, index).collect()
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), i is None, i))
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == Counter(
        (i, min(g)[2], len(g)) for g in groups.values() for _, _, i in g)
    assert sum(r["kept"] for r in got) == len(groups)
    # the same batch again, and one new text
    more = docs.limit(1).withColumn("text", F.lit("not seen before")).unionByName(docs)
    assert [r["doc_id"] is not None for r in exact_dedup.unique_documents(more, index).collect()] == [True]
    assert index.read().count() == len(groups) + 1


def test_exact_dedup_against_earlier_loads(spark, tmp_path):
    loads = [[(1, "a b"), (2, "ab"), (3, "c")], [(4, "a  b"), (5, "d"), (6, "d")]]
    kept = []
    for k, rows in enumerate(loads):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{k}/documents.parquet")
        got = exact_dedup.dedup_documents(spark, f"{tmp_path}/{k}", base=f"{tmp_path}/index", buckets=4).collect()
        kept.append({r["doc_id"]: (r["keep_id"], r["kept"]) for r in got})
    assert kept == [{1: (1, True), 2: (1, False), 3: (3, True)}, {4: (1, False), 5: (5, True), 6: (5, False)}]


def test_stopped_load_gives_the_first_verdicts(spark, docs, tmp_path, monkeypatch):
    index = exact_dedup.DigestIndex(spark, f"{tmp_path}/index", 4)
    append = exact_dedup.DigestIndex.append

    def stopping(self, winners):
        append(self, winners)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(exact_dedup.DigestIndex, "append", stopping)
        exact_dedup.dedup_batch(docs, index, batch="monday")
    verdicts = lambda rows: Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in rows.collect())
    again = verdicts(exact_dedup.dedup_batch(docs.repartition(2), index, batch="monday"))
    assert again == verdicts(exact_dedup.dedup_batch(docs, exact_dedup.new_index(spark)))
    assert not any(kept for *_, kept in verdicts(exact_dedup.dedup_batch(docs, index, batch="tuesday")))


def test_index_tables_of_long_paths_differ(spark, tmp_path):
    paths = [f"{tmp_path}/{first}/{'long-name-' * 12}" for first in "ab"]
    assert len({exact_dedup.DigestIndex(spark, p, 2).table for p in paths}) == 2


def test_exact_dedup_empty(spark, no_docs):
    assert exact_dedup.unique_documents(no_docs, exact_dedup.new_index(spark)).isEmpty()


def shingles(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = WORD.findall((text or "").translate(lower))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, rows):
    numbered = [(k, shingles(r[1])) for k, r in enumerate(sorted(rows, key=repr)) if r[0] is not None]
    ids = {k: r[0] for k, r in enumerate(sorted(rows, key=repr))}
    group = {k: k for k, _ in numbered}
    changed = True
    while changed:
        changed = False
        for a, x in numbered:
            for b, y in numbered:
                if x and y and 100 * len(x & y) >= 80 * len(x | y) and ids[group[a]] < ids[group[b]]:
                    group[b], changed = group[a], True
    want = Counter((ids[k], len(s), ids[group[k]]) for k, s in numbered)
    got = near_duplicates.near_duplicate_groups(docs.where("doc_id IS NOT NULL")).collect()
    assert Counter(map(tuple, got)) == want
    assert len({g for _, _, g in want}) < len(want)


def test_near_duplicates_keep_one(docs, no_docs):
    assert near_duplicates.without_near_duplicates(no_docs).isEmpty()
    once = near_duplicates.without_near_duplicates(docs)
    assert once.columns == docs.columns
    assert once.where(F.length("text") > 100).groupBy("text").count().where("count > 1").isEmpty()


def test_repeated_text(docs, rows, no_docs):
    first = {}
    data = [(i, LAST if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    size = repeated_text.WINDOW
    for _, order, text in data:
        for s in range(len(text) - size + 1):
            first[text[s:s + size]] = min(first.get(text[s:s + size], LAST), order)
    want = Counter()
    for i, order, text in data:
        gone = bytearray(len(text))
        for s in range(len(text) - size + 1):
            if first[text[s:s + size]] < order:
                gone[s:s + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want[i, len(text), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    got = repeated_text.without_repeats(docs)
    assert Counter((r["doc_id"], r["n_bytes"], len(r["spans"]), hashlib.sha256(r["kept"]).hexdigest())
                   for r in got.collect()) == want
    assert repeated_text.without_repeats(no_docs).isEmpty()


def test_widespread_lines(spark):
    # made-up sites: "Menu" is on all 30, "Rare" on 9 of them
    rows = [(i, f"Menu\nown text {i}\n\n" + ("  Rare" if i < 9 else "Menu "), f"s{i}") for i in range(30)]
    docs = spark.createDataFrame(rows + [(99, None, "s1"), (None, "Menu", None)], "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_widespread_lines(docs, 10).collect()}
    assert got[3] == ("own text 3\n\n  Rare", 1) and got[20] == ("own text 20\n", 2)
    assert got[99] == (None, 0) and got[None] == ("", 1)
    assert line_dedup.remove_widespread_lines(docs, 9).where("doc_id = 3").first()["n_removed"] == 2
    assert line_dedup.remove_widespread_lines(docs.limit(0), 10).isEmpty()
