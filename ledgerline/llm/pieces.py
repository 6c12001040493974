"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Encoding merges the best-scored pair of neighbouring symbols again and again.
Each merge tried is skipped with the dropout's chance, drawn anew wherever a
word stands, so that a frequent word has all its segmentations in the corpus. The
draws of a text follow from the seed and the text, so a rerun repeats them. With
a dropout of 0 the result is the model's plain encoding.

Characters without a piece, and the character that stands for a space, are
written as byte pieces, so decoding gives back every text exactly. NULL gives
NULL, an empty text no ids.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shipping import ship_library
from ledgerline.llm.tables import documents

MARK = "▁"  # stands for a space in pieces
#: No piece holds a line feed, so that it can keep the place of a mark in the text.
PLACE = "\n"


class PieceCodec:
    """Encodes and decodes with the merges of a SentencePiece BPE model."""

    def __init__(self, model_path: str, dropout: float, seed: int):
        import sentencepiece
        self.reseed = sentencepiece.set_random_generator_seed
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.dropout, self.seed = dropout, seed
        self.content = [b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                        else model.id_to_piece(i).replace(MARK, " ").encode() for i in range(model.get_piece_size())]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for b, i in enumerate(self.byte_ids):
            self.content[i] = bytes([b])

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; as in the model's own encoding, a space is put before it."""
        if not text:
            return np.zeros(0, np.int32)
        # the greatest 32-bit seed would ask for an arbitrary one
        self.reseed(xxhash.xxh64_intdigest(text, self.seed) % 0xFFFFFFFF)
        ids = self.model.sample_encode_as_numpy(text.replace(MARK, PLACE), nbest_size=-1, alpha=self.dropout)
        if MARK in text:
            marks = np.array([c == MARK for c in re.findall(f"[{PLACE}{MARK}]", text)])
            at = np.flatnonzero(ids == self.byte_ids[ord(PLACE)])[marks]
            first, *others = [self.byte_ids[b] for b in MARK.encode()]
            ids = ids.copy()
            ids[at] = first
            ids = np.insert(ids, np.repeat(at + 1, len(others)), np.tile(others, len(at)))
        return ids.astype(np.int32, copy=False)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.content.__getitem__, ids.tolist())).decode()[1:]


_codecs: dict[tuple, PieceCodec] = {}


def _codec(*settings) -> PieceCodec:
    if settings not in _codecs:
        _codecs[settings] = PieceCodec(*settings)
    return _codecs[settings]


def encoded(text: Column, model_path: str, dropout: float = 0.1, seed: int = 1) -> Column:
    """Ids of each text and whether they decode to it: struct<ids, exact>."""
    ship_library()
    @F.arrow_udf("ids array<int>, exact boolean")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model_path, dropout, seed)
        rows, exact = [], []
        for text in texts.to_pylist():
            ids = codec.encode(text or "")
            rows.append(ids)
            exact.append(codec.decode(ids) == (text or ""))
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)]).astype(np.int32)
        values = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        missing = texts.is_null()
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()), mask=missing)
        return pa.StructArray.from_arrays([lists, pa.array(exact, pa.bool_())], ["ids", "exact"])

    return encode(text)


def decoded(ids: Column, model_path: str) -> Column:
    """The text that the ids of each row stand for."""
    ship_library()
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(model_path, 0.0, 0)
        return pa.array([None if x is None else codec.decode(np.array(x, np.int32)) for x in lists.to_pylist()],
                        pa.string())

    return decode(ids)


def model_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(docs: DataFrame, model_path: str, ident: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ident, ids, n_ids and whether the ids decode to the text."""
    coded = docs.select(F.col(ident), encoded(F.col(text), model_path).alias("coded"))
    return coded.select(ident, "coded.ids", F.coalesce(F.size("coded.ids"), F.lit(0)).alias("n_ids"), "coded.exact")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document with a tenth of the merges dropped."""
    return encoded_documents(documents(spark, root), model_file())
