"""Words of many texts at once, as arrays of positions and 64-bit hashes.

A word is a longest run of digits, letters a-z (after lower-casing A-Z) and
characters beyond ASCII. Everything is computed on the bytes of an Arrow string
column with numpy, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)
# Lower-cased word bytes; 0 for all others.
_WORD_BYTE = np.where(
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80),
    _BYTES,
    np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, 0),
).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_GRAM = np.uint64(0xD6E8FEB86659FD93)
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    filled, step = 1, base
    while filled < n:
        m = min(filled, n - filled)
        out[filled : filled + m] = out[:m] * np.uint64(step)
        filled += m
        step = step * step & _MASK
    return out


class _Powers:
    """Powers of the base and of its inverse, grown to the longest run of bytes seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_BASE, n)
            self.down = _powers(pow(_BASE, -1, 1 << 64), n)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Words of the texts ``rows`` of a column.

    ``first[i]:first[i + 1]`` are the words of the i-th of these texts;
    ``start`` and ``end`` are their places in ``data``, the texts' bytes.
    """

    rows: slice
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    def text(self, a: int, b: int) -> str:
        """Words ``a`` to ``b`` (exclusive), lower-cased and joined by spaces."""
        return b" ".join(
            _WORD_BYTE[self.data[self.start[i] : self.end[i]]].tobytes() for i in range(a, b)
        ).decode()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def words_of(column: pa.Array, piece_bytes: int = 1 << 20) -> Iterator[Words]:
    """Words of a string column, for whole texts of about ``piece_bytes`` at a time."""
    if not len(column):
        return
    data, at = text_bytes(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(at, at[row] + piece_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield _words(data[at[row] : at[stop]], at[row : stop + 1] - at[row], slice(row, stop))
        row = stop


def _words(data: np.ndarray, at: np.ndarray, rows: slice) -> Words:
    n = len(data)
    value = _WORD_BYTE[data]
    inside = np.zeros(n + 2, dtype=bool)
    np.not_equal(value, 0, out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text may begin with a word right after another text's last word.
    begins[at] |= inside[1:][at]
    ends[at] |= inside[:-1][at]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _POWERS.get(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(value * up[:n], out=total[1:])
    hashed = mix((total[end] - total[start]) * down[start])
    return Words(rows, np.searchsorted(start, at), start, end, hashed, data)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` consecutive entries of ``words``."""
    if len(words) < k:
        return np.zeros(0, dtype=np.uint64)
    out = words[: len(words) - k + 1].copy()
    for j in range(1, k):
        out *= _GRAM
        out += words[j : len(words) - k + 1 + j]
    return mix(out)


def text_grams(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``k``-word shingles of each text, and where each text's begin.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(words.first)
    grams = gram_hashes(words.hash, k)
    per_text = np.maximum(counts - k + 1, (counts > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(per_text)])
    place = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], per_text)
    out = grams[np.minimum(place, len(grams) - 1)] if len(grams) else np.zeros(len(place), np.uint64)
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        own = words.hash[words.first[i] : words.first[i + 1]]
        out[first[i]] = gram_hashes(own, len(own))[0]
    return out, first


def sequence_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each text's whole word sequence."""
    counts = np.diff(words.first)
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], counts)
    up, down = _POWERS.get(int(counts.max(initial=0)) + 1)
    keys = []
    for powers in (up, down):
        total = np.zeros(len(words.hash) + 1, dtype=np.uint64)
        np.cumsum(words.hash * powers[place], out=total[1:])
        keys.append(mix((total[words.first[1:]] - total[words.first[:-1]]) + counts.astype(np.uint64)))
    return keys[0], keys[1]


def texts_of(column: pa.Array) -> list[str]:
    """The texts of a string column; nulls are empty, bytes that are not UTF-8 are replaced."""
    try:
        return [t or "" for t in column.to_pylist()]
    except UnicodeDecodeError:
        data, at = text_bytes(column)
        return [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]
