"""Vectorised hashing of words and byte windows over whole batches of text.

Texts reach Python as Arrow columns, so a batch is one byte array plus offsets.
A polynomial prefix sum over that array gives the hash of any substring in
constant time, and numpy then hashes millions of words a second without a
Python loop per word.  Work goes in slices of about a megabyte, so memory stays
bounded whatever the batch holds; one longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]  # A-Z hash as a-z
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES * 2)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: ``(first row, bytes, offsets of its rows)``.  A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word of each text; words are runs of non-space bytes, A-Z folded to a-z.

    Returns the hashes in text order and, per text, where its words begin
    (``len(offsets)`` values, so text ``i`` has words ``begins[i]:begins[i + 1]``).
    """
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_SPACE[raw]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    starts[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = powers(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_FOLDED[raw] * up, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``n``-word shingles.

    A text with fewer than ``n`` words has its whole word sequence as its one
    shingle; a text without words, or a null, has none.
    """
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    for _, raw, offsets in text_slices(column):
        words, begins = word_hashes(raw, offsets)
        windows = np.zeros(max(len(words) - n + 1, 0), np.uint64)
        for j in range(n if len(windows) else 0):
            windows += words[j:j + len(windows)] * factors[j]
        windows = mix(windows)
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if b - a >= n:
                ordered = np.sort(windows[a:b - n + 1])
                yield ordered[np.r_[True, ordered[1:] != ordered[:-1]]]
            elif b > a:
                yield mix((words[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
