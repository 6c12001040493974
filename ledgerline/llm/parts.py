"""Documents in parts of a few megabytes that ask all others about their content.

Work that compares every stretch of every text would be lost in one row for each
stretch. Instead the documents are dealt into parts by a hash. A part sends the
digests of its content, packed into one row for each bucket of digest values; the
task of a bucket sees which digests several parts hold and answers each part.
A part names a digest once, however many of its documents hold it, so no digest
fills a task with more rows than there are parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shipping import ship_library
from ledgerline.llm.words import Texts

PART_BYTES = 4 << 20
#: Stands for a NULL id, which comes after all others.
LAST_ID = (1 << 63) - 1


def dealt(docs: DataFrame, ident: str, text: str) -> tuple[DataFrame, int]:
    """Rows of part, id and text, and the number of parts, which follows the bytes of all texts."""
    ship_library()
    rows = docs.select(F.col(ident).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(total / PART_BYTES) + 1
    part = F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(parts)).cast("int")
    return rows.select(part.alias("part"), "id", "text"), parts


def opened(table: pa.Table) -> tuple[np.ndarray, Texts]:
    """Ids and texts of one part."""
    ids = table["id"].combine_chunks().fill_null(LAST_ID).to_numpy(zero_copy_only=False)
    texts = table["text"].combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.chunk(0) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return ids, Texts(0, np.zeros(1, np.int64), np.zeros(0, np.uint8))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return ids, Texts(0, offsets - offsets[0], data[offsets[0]:offsets[-1]])


def bucket_of(digests: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the upper half of 64-bit digests."""
    return (((digests >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32)


def slices(sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each distinct key and where it stands."""
    if len(sorted_keys):
        edges = np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
        for begin, end in zip([0, *edges], [*edges, len(sorted_keys)]):
            yield int(sorted_keys[begin]), slice(int(begin), int(end))


def gathered(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    """The packed arrays of all rows; NULL is an empty one."""
    return [np.frombuffer(x.as_buffer(), kind) if x.is_valid else np.zeros(0, kind) for x in column]


def joined(arrays: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, kind)


def first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Positions of the first row of each value of the first key, by the order of the others."""
    order = np.lexsort(keys[::-1])
    ranked = keys[0][order]
    return order[np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(order)]]
