"""Packing of tokenized documents into sequences of equal capacity, without padding where possible.

How documents combine depends on their lengths alone, and there are no more lengths than the
capacity. So the plan is made from the histogram of lengths: all patterns of two or three
documents that fill a sequence exactly are enumerated, and non-negative least squares fits how often
to repeat each so that the patterns use up the histogram. The repeats are rounded, and the
documents that are left go into the fullest sequence that has room for them, longest first.

The plan says for every length which places its first, second, ... document takes. Spark numbers
the documents of each length, and every task looks up the places of its own rows. The plan has at
most some hundred thousand entries for a capacity of 1024, however many documents there are.

A document is its token ids and a closing id; NULL counts as empty, so it is packed as the closing
id alone. A longer document than the capacity is cut from its end into full pieces, and the first
piece keeps the rest. Repeated rows are separate documents. An empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shipping import ship_library
from ledgerline.llm.tables import documents, staged, with_running_total

CAPACITY = 1024
CLOSING_ID = 2
#: Steps of the least-squares fit.
FIT_STEPS = 400
#: Shares of the fitted repeats that are tried.
SHARES = (1, 0.75, 0.5)
#: How the tokenizer divides a text into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"


class TokenIds:
    """Ids of texts in the vocabulary ``name`` of a folder of tokenizer files.

    The vocabulary's rank file gives the same ids as its tokenizer at a fifth of the time. The
    tokenizer takes over where the rank encoder gives up, on millions of spaces in a row.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        import tiktoken
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens={"<|endoftext|>": len(ranks)})
        self.whole = os.path.join(folder, f"{name}.json")

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer
            return np.array(Tokenizer.from_file(self.whole).encode(text, add_special_tokens=False).ids, np.uint32)


def document_pieces(docs: DataFrame, ident: str, text: str, tokenizer_dir: str, capacity: int) -> DataFrame:
    """The pieces of every document: id and ``PIECE_COLUMNS``."""
    ship_library()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(tokenizer_dir)
        for batch in batches:
            rows = []
            for row, body in enumerate(batch["text"]):
                ids = np.append(tokens.encode(body.as_py()), CLOSING_ID).astype("<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                rows += [(row, piece, start, end - start, zlib.crc32(ids[start:end]))
                         for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            row, piece, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)],
                ["id", *(field.split()[0] for field in PIECE_COLUMNS.split(", "))])

    rows = docs.select(F.col(ident).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, {PIECE_COLUMNS}")


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All pairs and triples of the given lengths that add up to the capacity; a pair has a 0."""
    held = np.zeros(capacity + 1, bool)
    held[[0, *lengths]] = True
    first, second = np.meshgrid(np.append(0, lengths), lengths, indexing="ij")
    third = capacity - first - second
    good = (first <= second) & (second <= third) & (third < capacity)
    good[good] = held[third[good]]
    return np.stack([first[good], second[good], third[good]], axis=1)


def fitted_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeats whose documents come nearest to the histogram by least squares.

    Accelerated projected gradient steps; a missing long document weighs more than a short
    one, which finds another place more easily.
    """
    weight = np.arange(len(histogram)) / len(histogram)

    def used(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(histogram))

    def gradient(difference: np.ndarray) -> np.ndarray:
        return (weight * difference)[patterns].sum(axis=1)

    direction = np.ones(len(patterns))
    for _ in range(20):
        direction = gradient(used(direction / np.linalg.norm(direction)))
    step = 0.9 / np.linalg.norm(direction)
    repeats, ahead, pace = np.zeros(len(patterns)), np.zeros(len(patterns)), 1.0
    for _ in range(FIT_STEPS):
        nearer = np.maximum(ahead - step * gradient(used(ahead) - histogram), 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = nearer + (pace - 1) / faster * (nearer - repeats)
        repeats, pace = nearer, faster
    return repeats


def best_fit(histogram: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Pack by best fit, longest first: (sequences, their lengths), treating equal sequences as one."""
    open_ones: dict[int, list[list]] = {}
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        while left:
            room = next((r for r in range(length, capacity) if open_ones.get(r)), capacity)
            sequences, filled = open_ones[room].pop() if room < capacity else [left, ()]
            each = min(room // length, left)
            taken = min(sequences, left // each)
            left -= taken * each
            open_ones.setdefault(room - each * length, []).append([taken, filled + (length,) * each])
            if taken < sequences and room < capacity:
                open_ones[room].append([sequences - taken, filled])
    return [(sequences, filled) for group in open_ones.values() for sequences, filled in group]


def packing_plan(histogram: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """For the number of documents of each length: (sequences, lengths of the documents in each).

    Where lengths are few or uneven, patterns can use up what other documents need. So the
    repeats are also tried at smaller ``SHARES``, and the plan with the fewest sequences is taken.
    """
    left = histogram.astype(np.int64).copy()
    full = [(int(left[capacity]), (capacity,))] if left[capacity] else []
    left[capacity] = 0
    patterns = full_patterns(np.flatnonzero(left), capacity)
    repeats = fitted_repeats(patterns, left) if len(patterns) else np.zeros(0)
    plans = [full + _rounded_plan(patterns, share * repeats, left.copy(), capacity) for share in SHARES]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _rounded_plan(patterns: np.ndarray, repeats: np.ndarray, left: np.ndarray,
                  capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Whole repeats, as far as documents are left for them, and best fit for the others."""
    plan = []
    for k in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats >= 0.5)]:
        lengths = [n for n in patterns[k].tolist() if n]
        times = min(round(repeats[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times:
            plan.append((times, tuple(lengths)))
            for n in lengths:
                left[n] -= times
    return plan + best_fit(left, capacity)


class Places:
    """Which sequence and offset the documents of each length take, in order of their numbers."""

    def __init__(self, plan: list[tuple[int, tuple[int, ...]]], capacity: int):
        next_number = [0] * (capacity + 1)
        slots, sequence = [], 0
        for times, lengths in plan:
            offset = 0
            for length in lengths:
                slots.append((length, next_number[length], sequence, offset))
                next_number[length] += times
                offset += length
            sequence += times
        slots.sort()
        self.length, self.number, self.sequence, self.offset = np.array(slots, np.int64).reshape(-1, 4).T
        self.begins = np.searchsorted(self.length, np.arange(capacity + 2))

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = np.empty(len(length), np.int64)
        for n in np.unique(length):
            rows = length == n
            begin, end = self.begins[n:n + 2]
            slot[rows] = begin + np.searchsorted(self.number[begin:end], number[rows], "right") - 1
        return self.sequence[slot] + number - self.number[slot], self.offset[slot]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to a written table of pieces."""
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    places = Places(packing_plan(histogram, capacity), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.find(batch["length"].to_numpy(), batch["number"].to_numpy())
            kept = [name for name in batch.schema.names if name != "number"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *map(pa.array, found)],
                                             [*kept, "sequence_id", "offset"])

    numbered = with_running_total(pieces, "length", 1, ["id", "piece", "ids_crc32"], "number")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.select(*pieces.columns, "number").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document, or piece of one, in sequences of 1024 tokens."""
    pieces = document_pieces(documents(spark, root), "doc_id", "text",
                             tokenizer_dir or os.environ["TOKENIZER_DIR"], CAPACITY)
    return pack_pieces(staged(pieces, "packing-pieces"), CAPACITY).withColumnRenamed("id", "doc_id")
