"""Sharding, mixing, filtering and tokenising on small invented rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing, pieces, quality, sharding, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizers")


def test_smallest_capacity():
    rng = random.Random(3)
    for _ in range(50):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        ends = range(len(sizes) + 1)
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in ends for b in ends if a <= b)
        cuts = [0, *sharding.minimax_cuts(sizes, 3), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best == sharding.smallest_capacity(sizes, 3)


def test_sharding(docs, rows, no_docs):
    got = sharding.balanced_shards(docs, 4).collect()
    assert sorted((r["doc_id"] or -1, r["size"]) for r in got) == sorted(
        (r[0] or -1, len((r[1] or "").encode()) + 16) for r in rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        shards[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 4
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.balanced_shards(no_docs, 4).isEmpty()


def test_mix_documents(spark, rows, tmp_path):
    """What the mix takes of every document: near the targets, and the same however files are divided."""
    rows = rows + [(3000 + i, f"more words of document {i} " * (1 + i % 400), f"site{i % 3}", None, None) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, row long")
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    taken = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            taken.append(sorted(map(tuple, mixing.mix_documents(spark, str(tmp_path)).collect()), key=repr))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert taken[0] == taken[1]
    source = {r[0]: r[2] for r in rows}
    sizes, targets, sums = Counter(), {}, Counter()
    for ident, size, source_size, target, n in taken[0]:
        assert n <= 3 * size
        if ident is not None:
            sums[source[ident]] += n
            targets[source[ident]] = target, source_size
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(s for _, s in targets.values()))
    for name, (target, source_size) in targets.items():
        assert target <= 3 * source_size + 1e-6
        # the row without an id has a few words of its source
        assert abs(sums[name] - target) <= 200, name


def test_mixing(docs, rows, no_docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixing.mixed_documents(no_docs).isEmpty()
    size = Counter()
    for _, text, source, *_ in rows:
        size[source] += len(WORD.findall(text or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    target, full = {}, set()
    while True:  # fill by weight; sources at their cap leave the rest to the others
        level = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        target = {s: 3 * size[s] if s in full else level * w for s, w in weight.items()}
        if not (over := {s for s in target if target[s] > 3 * size[s]}):
            break
        full |= over
    taken = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()}
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 5 for s in size)


def test_permutation(spark):
    for n in (1, 2, 37):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(5)).alias("x")).collect()
        assert sorted(r["x"] for r in got) == list(range(n))


def test_quality_counts(docs, rows):
    field = (np.eye(quality.FEATURES)[0], np.zeros((2, 2)))
    got = docs.select("doc_id", quality.judged(F.col("text"), field).alias("q")).select("doc_id", "q.*").collect()
    want = Counter()
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + s for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for s in range(3)}
        lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
             sum(lines.values()) - len(lines), len(again), failed, not failed] += 1
    assert Counter(map(tuple, got)) == want


def test_best_labels():
    rng = np.random.default_rng(1)
    for _ in range(30):
        scores, pull = rng.normal(size=6), rng.uniform(0, 1)
        change = np.array([[pull, -pull], [-pull, pull]])
        value = lambda y: sum(s for s, l in zip(scores, y) if l) + sum(change[a, b] for a, b in zip(y, y[1:]))
        every = [[k >> i & 1 for i in range(6)] for k in range(64)]
        assert max(every, key=value) == quality.best_labels(scores, change).astype(int).tolist()


def test_toxicity(spark):
    # invented insults with changing endings, to be learned from labelled texts
    rng = random.Random(5)
    plain = lambda: " ".join(rng.choice("the cat sat on a mat with some tea and bread".split()) for _ in range(40))
    rows = [(plain() + (f". you {rng.choice(['zorg', 'blarf'])}{rng.choice('aeiou')} {plain()}" if k % 3 == 0 else ""), k % 3 == 0)
            for k in range(400)]
    model = toxicity.fit([t for t, _ in rows[:300]], np.array([y for _, y in rows[:300]], int))
    held = spark.createDataFrame(rows[300:] + [(None, False), ("", False)], "text string, toxic boolean")
    scored = held.select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all((r["score"] >= 0.5) == r["toxic"] for r in scored)


def test_labelled_sample_takes_one_document_of_each_id(spark):
    docs = spark.createDataFrame([(1, f"text {k}") for k in range(50)] + [(2, "b"), (3, None), (4, "d")],
                                 "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, None)], "doc_id long, toxic int")
    sample = quality.labelled_sample(docs, labels, "toxic", 3)
    assert [(r["text"], r["label"]) for r in sample] == [("text 0", 1), ("b", 0)]


def test_clause_grammar():
    def read(*symbols):
        state, written = 0, []
        for s in symbols:
            state, out = toxicity.GRAMMAR.step(state, s)
            written.append(out)
        return written[-1]
    assert read("other", "insult") == "insult" and read("target", "other", "insult") == "aimed"
    assert read("negation", "other", "insult") == "denied" and read("report", "target", "insult") == "reported"
    assert read("negation", "other", "other", "other", "threat") == "threat"
    assert toxicity.clause_kinds(["other", "threat", "target"])[1] == "aimed"
    assert toxicity.clause_kinds(["threat", "other", "other", "other", "target"])[0] == "threat"
    assert toxicity.clause_kinds(["report", "insult", "target"])[1] == "reported"
    assert toxicity.clause_kinds(["negation", "threat", "target"])[1] == "denied"


@pytest.mark.parametrize("text,kind", [
    ("I will kill you.", "aimed"), ("Kill the process.", "threat"), ("Kill the process. You can.", "threat"),
    ("You zorg!", "aimed"), ('He said: "you zorg"', "reported"), ("One! two. a zorg", "insult"), ("never hurt them", "denied")])
def test_clauses_by_kind(text, kind):
    # "zorg" is an insult made up for the test
    inputs = toxicity.ToxicityModel({"zorg": 2.0}).inputs(text)
    assert [k for k, x in zip(toxicity.OUTPUTS, inputs) if x] == [kind]


@needs_tokenizers
def test_token_counts(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = Counter((i, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)
    assert Counter(map(tuple, docs.select("doc_id", token_counts.token_count(F.col("text"), path)).collect())) == want


@needs_tokenizers
def test_pieces(docs, rows):
    import sentencepiece
    path = pieces.model_file(TOKENIZERS)
    coded = docs.select("text", pieces.encoded(F.col("text"), path).alias("c")).select("text", "c.*")
    back = coded.select("text", "exact", pieces.decoded(F.col("ids"), path).alias("back")).collect()
    assert all(r["text"] == r["back"] and r["exact"] for r in back)
    model, codec = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceCodec(path, 0.0, 1)
    varied = pieces.PieceCodec(path, 0.3, 1)
    texts = [r[1] for r in rows if r[1] and "▁" not in r[1]]
    assert all(codec.encode(t).tolist() == model.encode(t) for t in texts)
    assert any(varied.encode(t).tolist() != model.encode(t) for t in texts)


@needs_tokenizers
def test_pieces_vary_wherever_a_word_stands():
    path = pieces.model_file(TOKENIZERS)
    plain, varied = pieces.PieceCodec(path, 0.0, 1), pieces.PieceCodec(path, 0.1, 1)
    text = "\n" + "restaurants\n" * 2000

    def segmentations(codec):
        ids = codec.encode(text)
        assert codec.decode(ids) == text and ids.tolist() == codec.encode(text).tolist()
        feeds = np.flatnonzero(ids == codec.byte_ids[10])
        return Counter(tuple(ids[a + 1:b].tolist()) for a, b in zip(feeds, feeds[1:]))

    (usual,), found = segmentations(plain), segmentations(varied)
    assert len(found) > 10 and found.most_common(1)[0][0] == usual
    assert 0.9 ** 10 < found[usual] / 2000 < 0.9


@needs_tokenizers
def test_pieces_keep_the_mark_that_stands_for_a_space():
    path = pieces.model_file(TOKENIZERS)
    for text in ["▁", " ▁ ", "a▁b ▁▁ c\n▁\n▁", "x\0▁y"]:
        for codec in (pieces.PieceCodec(path, 0.0, 1), pieces.PieceCodec(path, 0.5, 1)):
            assert codec.decode(codec.encode(text)) == text
