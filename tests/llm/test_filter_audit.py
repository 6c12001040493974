"""The audit of filter orders against running every order over small invented documents."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from ledgerline.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(rows):
    """The letters of the filters that each row fails."""
    found = []
    for ident, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        earlier = any((other or "") == text and i is not None and (ident is None or i < ident) for i, other, *_ in rows)
        found.append({name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": earlier}.items() if failed})
    return found


def by_running(parts, failed, good, toxic):
    counts = {}
    for part in set(parts):
        here = [i for i, p in enumerate(parts) if p == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(here)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failed[i]}
                left -= gone
                shapley[name] += len(gone)
                counts[part, order, step] = [
                    len(left), len(gone), sum(name in failed[i] for i in here) - len(gone),
                    sum(failed[i] == {name} for i in here), len(gone & good), len(gone & toxic)]
        for (p, order, step), row in counts.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in counts.items()}


def test_every_order(spark, tmp_path, rows):
    langs = ["en", "de", None, ""]
    long = [(1000 + i, " ".join(f"{'Word' if i % 2 else 'word'}{k % (60 + 50 * i)}" for k in range(220)) + " #" * (i % 3), None, None, None)
            for i in range(8)]
    rows = rows + long + [(2000, long[0][1], None, None, None), (999, long[3][1], None, None, None)]
    docs = [(r[0], r[1], langs[k % 4]) for k, r in enumerate(rows)]
    labels = [(i, q, t) for i, q, t in [(1, 1, 0), (2, 0, 1), (3, 1, 1), (3, 0, 0), (1002, 1, None), (2000, None, 1), (77777, 1, 1)]]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_audit.audit_documents(spark, str(tmp_path)).collect()
    expected = by_running([lang or "" for _, _, lang in docs], failures(rows),
                          {k for k, r in enumerate(rows) if r[0] in (1, 3, 1002)},
                          {k for k, r in enumerate(rows) if r[0] in (2, 3, 2000)})
    assert len(got) == len(expected) == 3 * 600
    assert {(r[0], r[1], r[2]): tuple(r)[3:] for r in got} == expected


def test_fields_hold_very_large_counts():
    counters = filter_audit.StepCounters("ABCDE")
    most = (1 << 62) + 12345
    count, removed = counters.unpacked(most * counters.integers[0b11111])
    assert count == most and (removed[:, 0] == most).all() and not removed[:, 1:].any()


def test_many_parts_and_no_documents(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "MOST_PARTS", 3)
    rows = spark.range(300).select((F.col("id") % 20).cast("string").alias("part"), (F.col("id") % 4).cast("int").alias("mask"),
                                   F.lit(True).alias("good"), F.lit(False).alias("toxic"))
    got = filter_audit.audit_filters(rows, "AB").where("step = 2").groupBy("filter_order").agg(F.sum("kept"), F.sum("good_lost"))
    assert sorted(map(tuple, got.collect())) == [("AB", 75, 75), ("BA", 75, 75)]
    assert filter_audit.audit_filters(rows.limit(0), "AB").isEmpty()
