"""Quality rules: counts over whole texts, and a line labeller that finds boilerplate.

A linear-chain conditional random field labels each line of a document as
content or boilerplate from its signs, capitals, repetitions and word lengths,
with a potential between neighbouring lines; Viterbi decoding gives the best
sequence. A document is kept if at least half of its words stand in content lines
and the counts raise no objection.

The field is fitted once per run on ``SAMPLE`` labelled documents at most. Lines
start with the label of their document; a second pass lets clean lines in poor
documents be content. NULL texts have no words and, like very short texts, are
not kept. Lines without a word have no label and don't count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shipping import ship_library
from ledgerline.llm.tables import documents
from ledgerline.llm.words import SPACE, Texts, mixed, repeated, string_hashes, text_blocks, word_hashes

#: Labelled documents from which the line labeller is fitted, at most.
SAMPLE = 4000
LEAST_WORDS = 50
#: Share of words in repeated stretches, in percent, above which a text fails.
MOST_REPEATED = 50
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
LETTER = np.isin(np.arange(256) & ~0x20, np.arange(ord("A"), ord("Z") + 1)) | (np.arange(256) >= 0x80)
CHARACTER_START = (np.arange(256) & 0xC0) != 0x80
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = 8


def measured(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The counts of each text; then of each line with a word: its text, words and features."""
    size = len(texts.starts) - 1
    data, space = texts.data, SPACE[texts.data]
    begins, owner, hashes = word_hashes(texts)
    windows = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, np.int64)
    key = mixed(hashes[windows] + mixed(hashes[windows + 1] + mixed(hashes[windows + 2] + owner[windows].astype(np.uint64))))
    again = np.zeros(len(begins), bool)
    twice = windows[repeated(key)]
    for shift in range(3):
        again[twice + shift] = True

    breaks = np.flatnonzero(data == 10) + 1
    filled = texts.starts[:-1][np.diff(texts.starts) > 0]
    lines = np.unique(np.concatenate([filled, breaks[breaks < len(data)]])) if len(data) else breaks
    line_of = np.searchsorted(lines, begins, "right") - 1
    words = np.bincount(line_of, minlength=len(lines))
    full = np.flatnonzero(words)
    line_text = texts.of(lines[full])
    # a line ends before its line feed; one without it equals one with it
    line_hash = string_hashes(data, lines, data == 10)[full]
    _, first = np.unique(mixed(line_hash + line_text.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019)), return_index=True)
    later = np.ones(len(full), bool)
    later[first] = False

    per_text = lambda values, of: np.bincount(of, values, size).astype(np.int64)
    counts = {"n_words": per_text(None, owner), "word_chars": texts.per_text(~space & CHARACTER_START[data]),
              "n_symbols": texts.per_text(SYMBOL[data]), "n_dup_lines": per_text(later, line_text),
              "n_repeat_words": per_text(again, owner)}

    in_line = lambda flags: np.add.reduceat(flags, lines, dtype=np.int64)[full] if len(lines) else np.zeros(0)
    letters, characters = in_line(LETTER[data]), np.maximum(1, in_line(~space))
    words = words[full]
    features = np.stack([
        np.ones(len(full)), in_line(SYMBOL[data]) / words, np.minimum(1, in_line(CAPITAL[data]) / np.maximum(1, letters)),
        np.bincount(line_of, again, len(lines))[full] / words, later, 1 - letters / characters,
        np.minimum(3, characters / words / 6), words < 4], axis=1)
    return counts, line_text, words, features


def best_labels(scores: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Viterbi decoding: 1 for content. ``scores`` are for content against boilerplate, ``change[a, b]`` for b after a."""
    to_0 = to_1 = 0.0
    came = []
    (a, b), (c, d) = change.tolist()
    for k, score in enumerate(scores.tolist()):
        if k:
            from_0, from_1 = (to_0 + a, to_1 + c), (to_0 + b, to_1 + d)
            came.append((from_0[1] > from_0[0], from_1[1] > from_1[0]))
            to_0, to_1 = max(from_0), max(from_1)
        to_1 += score
    labels = [to_1 > to_0]
    for step in reversed(came):
        labels.append(step[labels[-1]])
    return np.array(labels[::-1], bool)


def content_share(line_text: np.ndarray, words: np.ndarray, features: np.ndarray, size: int, field) -> np.ndarray:
    """Share of each text's words that stand in content lines."""
    weights, change = field
    scores = features @ weights
    content = scores > 0
    edges = np.flatnonzero(np.concatenate([[True], line_text[1:] != line_text[:-1], [True]])) if len(line_text) else []
    for begin, end in zip(edges[:-1], edges[1:]):
        if not (content[begin:end].all() or not content[begin:end].any()):  # else the chain agrees with its lines
            content[begin:end] = best_labels(scores[begin:end], change)
    return np.bincount(line_text, words * content, size) / np.maximum(1, np.bincount(line_text, words, size))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
    return weights


def fit_field(texts: list[str], good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and 2 x 2 change scores of the line labeller.

    The fit maximises the likelihood of each line's label given its neighbours' labels.
    """
    owner, rows, at = [], [], 0
    for block in text_blocks(pa.array(texts, pa.string())):
        _, line_text, _, features = measured(block)
        owner.append(line_text + at)
        rows.append(features)
        at += len(block.starts) - 1
    owner = np.concatenate([np.zeros(0, np.int64), *owner])
    x = np.concatenate([np.zeros((0, FEATURES)), *rows])
    label = good[owner].astype(float)
    if not 0 < label.mean() < 1:
        return np.eye(FEATURES)[0], np.zeros((2, 2))  # nothing to learn from: all lines are content
    label = np.where(label == 1, 1.0, x @ _logistic(x, label) > 0)
    linked = owner[1:] == owner[:-1]
    before, after = np.zeros(len(label)), np.zeros(len(label))
    before[1:] = np.where(linked, 2 * label[:-1] - 1, 0)
    after[:-1] = np.where(linked, 2 * label[1:] - 1, 0)
    weights = _logistic(np.column_stack([x, before + after]), label, ridge=5.0)
    pull = max(0.0, weights[-1])
    return weights[:-1], np.array([[pull, -pull], [-pull, pull]]) / 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, text: str = "text") -> list:
    """At most ``most`` rows of id, label (0 or 1) and text, a repeatable choice by hashed id.

    Of several documents with one id, the text that sorts first is taken.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    chosen = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most)
    found = docs.where(F.col(text).isNotNull()).join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
    one_each = found.groupBy("id", "label").agg(F.min(text).alias("text"))
    return sorted(one_each.collect(), key=lambda r: r["id"])


def judged(text: Column, field) -> Column:
    """Struct of the counts, base_failed and kept for each text."""
    ship_library()
    fields = ", ".join(f"{c} long" for c in COUNTS)

    @F.arrow_udf(f"{fields}, base_failed boolean, kept boolean")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((0, len(COUNTS) + 2), np.int64)]
        for block in text_blocks(texts):
            counts, *lines = measured(block)
            share = content_share(*lines, len(block.starts) - 1, field)
            failed = (counts["n_words"] < LEAST_WORDS) \
                | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
            parts.append(np.column_stack([*(counts[c] for c in COUNTS), failed, ~failed & (share >= 0.5)]))
        table = np.concatenate(parts)
        columns = [pa.array(table[:, i]) for i in range(len(COUNTS))] \
            + [pa.array(table[:, i].astype(bool)) for i in (-2, -1)]
        return pa.StructArray.from_arrays(columns, [*COUNTS, "base_failed", "kept"])

    return judge(text)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document; ``labels.quality`` teaches the line labeller."""
    docs = documents(spark, root)
    sample = labelled_sample(docs, spark.read.parquet(f"{root}/labels.parquet"), "quality", SAMPLE)
    field = fit_field([r["text"] for r in sample], np.array([r["label"] for r in sample], int))
    return docs.select("doc_id", judged(F.col("text"), field).alias("found")).select("doc_id", "found.*")
