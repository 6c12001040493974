"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts are taken in blocks of a few megabytes, so that memory stays bounded; one
text is never divided, and a longer one makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_rng = np.random.default_rng(20240229)
#: A random number for each byte value, and the base of the position factors, for hashes of strings.
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@dataclass
class Texts:
    """Texts ``first`` to ``first + len(starts) - 2`` of an array; text i has bytes starts[i] to starts[i + 1]."""

    first: int
    starts: np.ndarray
    data: np.ndarray

    def of(self, positions: np.ndarray) -> np.ndarray:
        """The text in which each byte position lies."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def blocks(self, size: int) -> Iterator[Texts]:
        """The same texts in blocks of at most ``size`` bytes; a longer text is a block of its own."""
        at, count = 0, len(self.starts) - 1
        while at < count:
            end = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + size, "right")) - 1)
            yield Texts(self.first + at, self.starts[at:end + 1] - self.starts[at], self.data[self.starts[at]:self.starts[end]])
            at = end

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a number for each byte, per text."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def text_blocks(texts: pa.Array) -> Iterator[Texts]:
    """Blocks of texts; NULL counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    yield from Texts(0, offsets - offsets[0], data[offsets[0]:offsets[-1]]).blocks(BLOCK_BYTES)


def string_hashes(data: np.ndarray, begins: np.ndarray, skip: np.ndarray | None = None) -> np.ndarray:
    """Hash of each stretch from one of ``begins`` to the next, without the bytes marked in ``skip``."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data)))) if begins[0] == 0 else \
        np.arange(len(data)) - np.repeat(np.append(0, begins), np.diff(np.concatenate([[0], begins, [len(data)]])))
    powers = np.full(int(place.max()) + 1, FACTOR)
    powers[0] = 1
    codes = BYTE_CODES[data] * np.multiply.accumulate(powers)[place]
    if skip is not None:
        codes[skip] = 0
    return mixed(np.add.reduceat(codes, begins))


def word_edges(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word ``[^\\x20\\x09-\\x0D]+``."""
    inside = ~SPACE[texts.data]
    before = np.concatenate([[False], inside[:-1]])[:len(inside)]
    edge = texts.starts[:-1][np.diff(texts.starts) > 0]
    before[edge] = False
    begins = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])[:len(inside)]
    after[edge[1:] - 1] = False
    return begins, np.flatnonzero(inside & ~after) + 1


def word_hashes(texts: Texts, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, text number and hash of every word; ``lower`` treats A-Z as a-z."""
    begins, _ = word_edges(texts)
    data = LOWER[texts.data] if lower else texts.data
    return begins, texts.of(begins), string_hashes(data, begins, SPACE[texts.data])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])
    out = np.empty(len(keys), dtype=bool)
    out[order] = same[1:] | same[:-1]
    return out
