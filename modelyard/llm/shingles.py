"""Hashes of word sequences, computed for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTES = mix(np.arange(1, 257, dtype=np.uint64))
BYTES[ord("A"):ord("Z") + 1] = BYTES[ord("a"):ord("z") + 1]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, ASCII letters in lower case, and the number of words of each text."""
    nothing, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), nothing, blank)
    ends = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset + 1:ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2], np.uint8)[:ends[-1] if len(ends) else 0]
    blank = BLANK[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    starts, stops = edges[::2], edges[1::2]
    # A word's hash is a polynomial in BASE; dividing by the power at its start makes it independent of the place.
    powers = np.cumprod(np.full(len(data), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(blank, np.uint64(0), BYTES[data]) * powers)])
    inverse = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64))
    hashes = mix((sums[stops] - sums[starts]) * inverse[starts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The different ``width``-word sequences of every text as sorted hashes, and their number per text.

    A text with fewer words has its whole sequence as the only one; without words it has none.
    """
    words, counts = word_hashes(texts)
    first = np.cumsum(counts) - counts
    amounts = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), amounts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(amounts) - amounts, amounts) + first[owner]
    left = first[owner] + counts[owner] - at
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    hashes = np.zeros(len(owner), np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(BASE) + np.where(k < left, padded[at + k], np.uint64(0))
    hashes = mix(hashes)
    for begin, end in zip(np.cumsum(amounts) - amounts, np.cumsum(amounts)):
        hashes[begin:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(counts))
