"""Hashes of words and of runs of words, computed for whole columns of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BYTE_FACTOR = np.uint64(0x100000001B3)
#: Bytes of text hashed at a time, which bounds the temporary arrays.
STEP = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_spans(texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a column of texts: its bytes, each word's start and end, and each text's first word.

    A word is a run of bytes that are not marked in ``gaps``: ASCII white space, if
    not given.  The last array
    has one entry more than there are texts; null texts have no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(gaps[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = edges[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a word ends where its text does
    starts[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return (LOWER[data] if lower else data), starts, ends, np.searchsorted(starts, edges)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(starts), np.uint64)
    powers = _powers(BYTE_FACTOR, int((ends - starts).max(initial=0)) + 1)
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + STEP)))
        sizes = ends[at:end] - starts[at:end]
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        values = data[place + np.repeat(starts[at:end], sizes)].astype(np.uint64) + np.uint64(1)
        out[at:end] = np.add.reduceat(values * powers[place], first)
        at = end
    return mix(out)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words, by doubling shorter runs.

    Runs are taken over the whole array; the caller drops those that cross texts.
    """
    done, size = None, 0
    level, length = words, 1
    while True:
        if n & length:
            shift = _powers(FACTOR, length + 1)[length]
            done = level if done is None else done[:len(done) - length] * shift + level[size:size + len(done) - length] \
                if len(done) > length else level[:0]
            size += length
        if 2 * length > n:
            return mix(done) if done is not None else words
        level = level[:-length] * _powers(FACTOR, length + 1)[length] + level[length:] if len(level) > length else level[:0]
        length *= 2


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` consecutive values, by doubling."""
    length = 1
    while 2 * length <= n:
        values = np.minimum(values[:-length], values[length:]) if len(values) > length else values[:0]
        length *= 2
    rest = n - length
    return np.minimum(values[:len(values) - rest], values[rest:]) if len(values) > rest else values[:0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4_000_000):
    """The batch in pieces of bounded text, so that temporary arrays stay small."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
