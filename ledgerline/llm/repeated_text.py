"""Removal of text that an earlier document already has, byte for byte.

Every string of ``WINDOW`` bytes that also starts in a document with a smaller id
is removed wherever it stands. The suffixes that start at the windows are ordered by
most-significant digits, only as deep as the window, and only groups with several
members go on to the next digit:

1. The first digit of a window is its anchor, the 16-byte string in it with the
   smallest hash. Neighbouring windows mostly share an anchor, so one entry
   stands for a whole run of them. Runs with the same anchor and the same text
   are equal groups; every run but that of the smallest id is removed.
2. Runs whose anchor and 16 bytes to its left or right agree, but not the whole
   text, may share some windows. Only their windows are ordered to full depth.

Equal digests of 64 bits count as equal strings. NULL texts are empty. A NULL id
comes after all others; rows with equal ids never remove from each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.parts import (bucket_of, dealt, first_of_each, gathered, joined, opened, slices)
from ledgerline.llm.tables import documents
from ledgerline.llm.words import Texts, mixed, repeated

WINDOW = 50
ANCHOR = 16
#: How far an anchor can stand from the start of its window.
REACH = WINDOW - ANCHOR
ENTRY = np.dtype([("anchor", "<u4"), ("run", "<u8"), ("left", "u1"), ("right", "u1")])


class Runs:
    """Runs of windows with one anchor: begin, last (window starts), owner (text) and digests."""

    def __init__(self, texts: Texts):
        data, n = np.ascontiguousarray(texts.data), len(texts.data)
        if n < WINDOW:
            self.begin = self.last = self.owner = np.zeros(0, np.int64)
            self.anchor = self.run = self.left = self.right = self.grams = np.zeros(0, np.uint64)
            return
        eights = np.ndarray((n - 7,), "<u8", data, strides=(1,))
        grams = eights[:n - ANCHOR + 1] * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
        grams += eights[8:]
        grams *= np.uint64(0xD6E8FEB86659FD93)
        grams ^= grams >> np.uint64(29)
        self.grams = grams
        # the lower bits hold the position, so that a minimum also tells where it is, the first of equals
        below = (np.uint64(1) << np.uint64(n.bit_length())) - np.uint64(1)
        least = (grams & ~below) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < REACH + 1:
            step = min(width, REACH + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        crossing = np.zeros(n + 1, np.int64)
        np.add.at(crossing, np.maximum(texts.starts[:-1], texts.starts[1:] - WINDOW + 1), 1)
        np.add.at(crossing, texts.starts[1:], -1)
        starts = np.flatnonzero(np.cumsum(crossing)[:len(least)] == 0)
        place = (least[starts] & below).astype(np.int64)
        new = np.concatenate([[True], (place[1:] != place[:-1]) | (np.diff(starts) != 1)])[:len(place)]
        first = np.flatnonzero(new)
        self.begin, place = starts[first], place[first]
        self.last = starts[np.append(first[1:], len(starts)) - 1] if len(first) else starts
        self.owner = texts.of(self.begin)
        self.anchor = grams[place]
        self.left = grams[np.maximum(place - ANCHOR, 0)]
        self.right = grams[np.minimum(place + ANCHOR, len(grams) - 1)]
        self.run = self.digest(self.begin, self.last + REACH, 2 * REACH)

    def digest(self, begin: np.ndarray, last: np.ndarray, reach: int) -> np.ndarray:
        """Digest of the bytes from ``begin`` to the end of the 16-byte string at ``last``."""
        digest = mixed((last - begin).astype(np.uint64))
        for shift in range(0, reach + ANCHOR, ANCHOR):
            digest = mixed(digest * np.uint64(3) + self.grams[np.minimum(begin + shift, last)])
        return digest

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, text and digest of every window of the chosen runs."""
        counts = self.last[chosen] - self.begin[chosen] + 1
        begins = np.repeat(self.begin[chosen] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return begins, np.repeat(self.owner[chosen], counts), self.digest(begins, begins + REACH, REACH)


def _packed(part: int, buckets: np.ndarray, ids: np.ndarray, data: np.ndarray) -> pa.Table:
    """One row for each bucket, with ids in 4 bytes where they fit."""
    order = np.argsort(buckets, kind="stable")
    rows = []
    for bucket, at in slices(buckets[order]):
        own = ids[order[at]]
        low = int(own.min())
        narrow = int(own.max()) - low < 1 << 32
        rows.append((bucket, part, low if narrow else None, (own - low).astype("<u4").tobytes() if narrow else own.tobytes(),
                     data[order[at]].tobytes()))
    kinds = [("bucket", pa.int32()), ("part", pa.int32()), ("low", pa.int64()), ("ids", pa.binary()), ("data", pa.binary())]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], [k for k, _ in kinds])


PACKED = "bucket int, part int, low long, ids binary, data binary"
ANSWER = "part int, removed binary, unsettled binary, windows binary"


def _unpacked(table: pa.Table, kind) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part, id and entry of every packed row."""
    data = gathered(table["data"], kind)
    ids = [np.frombuffer(x.as_buffer(), np.int64) if low is None else np.frombuffer(x.as_buffer(), "<u4") + np.int64(low)
           for x, low in zip(table["ids"], table["low"].to_pylist())]
    parts = np.repeat(table["part"].to_numpy(), [len(x) for x in data])
    return parts, joined(ids, np.int64), joined(data, kind)


def _answer(part: np.ndarray, **found: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """Digests for each part: name = (which entries, digests of all entries)."""
    rows = []
    for name, (flags, digests) in found.items():
        order = np.flatnonzero(flags)[np.argsort(part[flags], kind="stable")]
        rows += [{"part": p, name: digests[order[at]].tobytes()} for p, at in slices(part[order])]
    kinds = [("part", pa.int32()), ("removed", pa.binary()), ("unsettled", pa.binary()), ("windows", pa.binary())]
    return pa.table([pa.array([r.get(k) for r in rows], kind) for k, kind in kinds], [k for k, _ in kinds])


def _ask_runs(buckets: int):
    def ask(table: pa.Table) -> pa.Table:
        ids, texts = opened(table)
        runs = Runs(texts)
        own = ids[runs.owner]
        first = first_of_each(runs.run, own)
        entries = np.empty(len(first), ENTRY)
        for name in ENTRY.names:
            entries[name] = getattr(runs, name)[first]
        return _packed(table["part"][0].as_py(), bucket_of(runs.anchor[first], buckets), own[first], entries)
    return ask


def _match_runs(table: pa.Table) -> pa.Table:
    part, ids, entries = _unpacked(table, ENTRY)
    order = np.lexsort((ids, entries["run"]))
    part, ids, entries = part[order], ids[order], entries[order]
    run, anchor = entries["run"], entries["anchor"].astype(np.uint64) << np.uint64(9)
    new = np.concatenate([[True], run[1:] != run[:-1]])[:len(run)]
    later = ids > ids[np.maximum.accumulate(np.where(new, np.arange(len(run)), 0))] if len(run) else new
    heads = np.flatnonzero(new)
    near = repeated(anchor[heads] | entries["left"][heads]) \
        | repeated(anchor[heads] | np.uint64(256) | entries["right"][heads])
    unsettled = near[np.cumsum(new) - 1] & ~later if len(run) else new
    return _answer(part, removed=(later, run), unsettled=(unsettled, run))


def _ask_windows(buckets: int):
    def ask(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(docs):
            return _packed(0, np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        ids, texts = opened(docs)
        runs = Runs(texts)
        first = first_of_each(runs.run, ids[runs.owner])
        chosen = first[np.isin(runs.run[first], joined(gathered(answers["unsettled"], np.uint64), np.uint64))]
        _, owner, digests = runs.windows(chosen)
        least = first_of_each(digests, ids[owner])
        return _packed(docs["part"][0].as_py(), bucket_of(digests[least], buckets), ids[owner[least]], digests[least])
    return ask


def _match_windows(table: pa.Table) -> pa.Table:
    part, ids, digests = _unpacked(table, np.uint64)
    order = np.lexsort((ids, digests))
    part, ids, digests = part[order], ids[order], digests[order]
    new = np.concatenate([[True], digests[1:] != digests[:-1]])[:len(digests)]
    later = ids > ids[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] if len(new) else new
    return _answer(part, windows=(later, digests))


def _after_first(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which rows have a smaller id with the same key among them."""
    _, group = np.unique(keys, return_inverse=True)
    least = np.full(int(group.max()) + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return ids > least[group]


def _remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
    ids, texts = opened(docs)
    runs = Runs(texts)
    told = {k: joined(gathered(answers[k], np.uint64), np.uint64) for k in ("removed", "unsettled", "windows")}
    own = ids[runs.owner]
    whole = np.isin(runs.run, told["removed"]) | _after_first(runs.run, own)
    begins, owner, digests = runs.windows(np.flatnonzero(~whole & np.isin(runs.run, told["unsettled"])))
    again = np.isin(digests, told["windows"]) | _after_first(digests, ids[owner])
    n = len(texts.data)
    depth = np.bincount(np.concatenate([runs.begin[whole], begins[again]]), minlength=n + 1) \
        - np.bincount(np.concatenate([runs.last[whole], begins[again]]) + WINDOW, minlength=n + 1)
    gone = np.cumsum(depth)[:n] > 0
    edge = np.zeros(n + 1, bool)
    edge[texts.starts] = True
    starts = np.flatnonzero(gone & (edge[:n] | ~np.concatenate([[False], gone[:-1]])[:n]))
    ends = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]])[:n])) + 1
    first = np.searchsorted(starts, texts.starts)
    base = np.repeat(texts.starts[:-1], np.diff(first))
    spans = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["begin", "end"])
    kept = [texts.data[a:b] if i == j else texts.data[a:b][~gone[a:b]]
            for a, b, i, j in zip(texts.starts[:-1], texts.starts[1:], first[:-1], first[1:])]
    return pa.table({
        "id": docs["id"], "n_bytes": pa.array(np.diff(texts.starts)),
        "spans": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), spans),
        "kept": pa.array([k.tobytes() for k in kept], pa.binary())})


def without_repeats(docs: DataFrame, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ident, n_bytes, spans (the removed bytes, begin to end) and kept (the other bytes)."""
    rows, buckets = dealt(docs, ident, text)
    by_part = rows.groupBy("part")
    runs = (by_part.applyInArrow(_ask_runs(buckets), PACKED)
            .groupBy("bucket").applyInArrow(_match_runs, ANSWER))
    unsettled = runs.select("part", "unsettled").where("unsettled IS NOT NULL")
    windows = (by_part.cogroup(unsettled.groupBy("part")).applyInArrow(_ask_windows(buckets), PACKED)
               .groupBy("bucket").applyInArrow(_match_windows, ANSWER))
    found = by_part.cogroup(runs.unionByName(windows).groupBy("part")).applyInArrow(
        _remove, "id long, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary")
    return found.withColumnRenamed("id", ident)


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once text of earlier documents is removed."""
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
