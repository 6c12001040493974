"""Token counts of whole texts without making token ids.

A word-level tokenizer gives a pre-token (a word, a digit, a run of signs) the
same pieces wherever it stands. So the pieces of each distinct pre-token are
counted once in each worker and joined to the pre-tokens of the documents
through a hash table there; a text's count is the sum. The table is emptied at
``MOST_KNOWN`` entries, which bounds memory and changes no result. Nothing is
shuffled: distributing (document, pre-token) pairs would move more bytes than
the texts have.

Texts with characters on which Python and the tokenizer's own rules could differ
(control characters, scripts beyond Latin) are given to the tokenizer whole.
NULL counts as empty.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shipping import ship_library
from ledgerline.llm.tables import documents

MOST_KNOWN = 1_000_000
#: One pre-token: an English ending, letters, one digit or other signs (of common characters).
PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
SPECIAL = re.compile(r"<\|startoftext\|>|<\|endoftext\|>")
#: Anything but Latin letters, digits, white space and common signs.
UNCOMMON = re.compile("[^\t-\r -~¡-±´-¸º»¿-ɏ‐-‧‰-⁞₠-₿]")


class PieceCounter:
    """Counts the pieces of texts, remembering those of each pre-token."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces: dict[str, int] = {}

    def learn(self, tokens: list[str]) -> None:
        """Count the pieces of new pre-tokens, encoded side by side as one text."""
        owners = self.tokenizer.encode(" ".join(tokens), add_special_tokens=False).word_ids
        self.pieces.update(zip(tokens, np.bincount(owners, minlength=len(tokens)).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        if len(self.pieces) > MOST_KNOWN:
            self.pieces.clear()
        counts = []
        for text in texts:
            if UNCOMMON.search(text) or SPECIAL.search(text):
                counts.append(len(self.tokenizer.encode(text, add_special_tokens=False).ids))
                continue
            tokens = PRE_TOKEN.findall(text.lower())
            if new := list(set(tokens).difference(self.pieces)):
                self.learn(new)
            counts.append(sum(map(self.pieces.__getitem__, tokens)))
        return counts


_counters: dict[str, PieceCounter] = {}


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text."""
    ship_library()
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if tokenizer_path not in _counters:
            _counters[tokenizer_path] = PieceCounter(tokenizer_path)
        return pa.array(_counters[tokenizer_path].count(texts.to_pylist()), pa.int64())

    return count(F.coalesce(text, F.lit("")))


def count_document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = documents(spark, root).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
