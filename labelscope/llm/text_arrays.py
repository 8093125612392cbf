"""Whole columns of text as NumPy arrays: word spans, span hashes, row slices.

Python code that looks at every word of a corpus works on one Arrow batch at a
time here, with array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 3 << 20
#: The white space that separates words: space, tab, line feed, VT, FF, CR.
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VECTOR_BYTES = 64


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows so that each piece holds about ``limit`` bytes of text.

    Memory per task then follows the longest single text, not the batch size.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the n + 1 offsets of its rows.

    A null is an empty text. ``lower`` folds A-Z only.
    """
    packed = pa.concat_arrays([pc.fill_null(column, "").cast(pa.large_binary())])
    offsets = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset : packed.offset + len(packed) + 1]
    values = packed.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    data = data[offsets[0] : offsets[-1]]
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every word, and the first word of each row (n + 1 values)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that equal sums of results mean equal inputs in practice."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span.

    Spans of up to 64 bytes are hashed together, eight bytes a round; the few
    longer ones go to xxHash one by one.
    """
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:-8] = data
    blocks = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    keep = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
    lengths = np.asarray(lengths, np.int64)
    out = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    left = np.flatnonzero((lengths > 0) & (lengths <= _VECTOR_BYTES))
    for at in range(0, _VECTOR_BYTES, 8):
        if at:
            left = left[lengths[left] > at]
        if not len(left):
            break
        out[left] = mix(out[left] ^ (blocks[starts[left] + at] & keep[np.minimum(lengths[left] - at, 8)]))
    view = memoryview(np.ascontiguousarray(data))
    for i in np.flatnonzero(lengths > _VECTOR_BYTES):
        out[i] = xxhash.xxh3_64_intdigest(view[starts[i] : starts[i] + lengths[i]])
    return out


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words that stays in one row.

    Returns the hashes and, for each, the index of the run's first word.
    """
    count = max(0, len(words) - width + 1)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(row[:count] == row[width - 1 :][:count]) if count else np.empty(0, np.int64)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        out = mix(out + words[at + k] + np.uint64(k + 1))
    return out, at
