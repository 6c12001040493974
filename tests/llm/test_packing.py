"""Packing: ids against the tokenizer, places against the rules of a sequence, plans against lower bounds."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ledgerline.llm import packing


def check_places(got, capacity):
    """Every sequence is filled from 0 without gaps and not beyond the capacity; returns their number."""
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
    return len(sequences)


def test_pack_documents(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer
    long = [(5000, "many words here " * 1500, None, None, None), (5001, "x" * 200_000, None, None, None)]
    spark.createDataFrame(long, docs.schema).unionByName(docs).write.parquet(f"{tmp_path}/documents.parquet")
    got = packing.pack_documents(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for ident, text, *_ in rows + long:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        start, piece = 0, 0
        while start < len(ids):
            end = start + ((len(ids) - start) % 1024 or 1024)
            expected.append((ident, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            start, piece = end, piece + 1
    assert sorted(map(repr, (tuple(r)[:5] for r in got))) == sorted(map(repr, expected))
    fewest = -(-sum(r["length"] for r in got) // 1024)
    assert check_places(got, 1024) <= fewest + 1


def test_rank_file_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer
    tokens = packing.TokenIds(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_file(tokens.whole)
    rng = np.random.default_rng(1)
    for low, high in ((9, 127), (1, 0x2FF), (0x370, 0x1FFF), (0x2000, 0x33FF), (0x1F300, 0x1FAFF)):
        for _ in range(100):
            text = "".join(map(chr, rng.choice([32, 32, 39, 115, *rng.integers(low, high, 12)], 60)))
            assert tokens.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    for text in ("a<|endoftext|>b", " " * 2_000_000):
        assert tokens.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("low, high, count", [(1, 1025, 30000), (1, 200, 5000), (300, 900, 20000), (513, 1024, 100), (700, 701, 50)])
def test_plan_uses_every_document(low, high, count):
    histogram = np.bincount(np.random.default_rng(2).integers(low, high, count), minlength=1025)
    plan = packing.packing_plan(histogram, 1024)
    used = np.zeros(1025, np.int64)
    for times, lengths in plan:
        assert times > 0 and sum(lengths) <= 1024
        np.add.at(used, list(lengths), times)
    assert (used == histogram).all()
    sequences = sum(times for times, _ in plan)
    fewest = max(-(-int(histogram @ np.arange(1025)) // 1024), int(histogram[513:].sum()))
    assert fewest <= sequences <= 1.01 * fewest + 1


def test_patterns_fit_a_planned_histogram():
    """Documents that exactly two patterns can have made are packed without padding."""
    histogram = np.zeros(101, np.int64)
    np.add.at(histogram, [30, 70, 20, 33, 47], [900, 900, 400, 400, 400])
    assert sorted(packing.packing_plan(histogram, 100)) == [(400, (20, 33, 47)), (900, (30, 70))]


def test_empty(spark, no_docs):
    pieces = packing.document_pieces(no_docs, "doc_id", "text", os.environ["TOKENIZER_DIR"], 1024)
    assert packing.pack_pieces(pieces, 1024).isEmpty()
