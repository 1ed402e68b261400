"""Vectorised word and word-window hashes of whole Arrow text columns.

Texts are hashed as UTF-8 bytes, many documents at a time, without a Python
object per word. A word is a maximal run of word bytes; `WHITE_SPACE_WORDS` and
`ALPHANUMERIC_WORDS` say which bytes those are. Hashes have 64 bits and depend
only on the bytes, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = 0xD6E8FEB86659FD93
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(separators: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte; 0 marks a separator, and A-Z count as a-z."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    values = mixed(lower + np.uint64(1)) | np.uint64(1)
    values[separators] = 0
    return values


_BYTES = np.arange(256)
WHITE_SPACE_WORDS = _byte_values((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
ALPHANUMERIC_WORDS = _byte_values(
    (_BYTES < 48) | ((_BYTES > 57) & (_BYTES < 65)) | ((_BYTES > 90) & (_BYTES < 97)) | ((_BYTES > 122) & (_BYTES < 128))
)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        _powers = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b)])) for b in (_BASE, _BASE_INVERSE))
    return _powers


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, bytes, row offsets) of about `limit` bytes.

    A row is never cut, so a longer text forms a slice of its own. NULL counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, end, raw[ends[row] : ends[end]], ends[row : end + 1] - ends[row]
        row = end


def _word_starts(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(inside)]
    first[heads] = inside[heads]
    return np.flatnonzero(first)


def word_hashes(raw: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in text order, and each row's bounds among them."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    values = words[raw]
    inside = values != 0
    starts = _word_starts(inside, offsets)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    up, down = _power_tables(len(raw))
    values *= up[: len(raw)]
    return mixed(np.add.reduceat(values, starts) * down[starts]), bounds


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words that begin at each word, ignoring row bounds; the last `length` - 1 are left out."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, np.uint64(length))
    factor = 1
    for i in range(length):
        total += hashes[i : i + n] * np.uint64(factor)
        factor = factor * _STEP % (1 << 64)
    return mixed(total)


def prefix_hashes(raw: np.ndarray, offsets: np.ndarray, words: np.ndarray, lengths: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each length, hashes of the words cut to so many bytes at most; and each row's bounds among the words.

    A word that is not longer than a length has one hash of its own for all such lengths.
    """
    hashes, bounds = word_hashes(raw, offsets, words)
    if not len(hashes):
        return [hashes] * len(lengths), bounds
    values = words[raw]
    inside = values != 0
    starts = _word_starts(inside, offsets)
    ends = _word_starts(inside[::-1], len(raw) - offsets[::-1])[::-1]
    ends = len(raw) - ends
    up, down = _power_tables(len(raw))
    values *= up[: len(raw)]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    cut = [np.minimum(starts + length, ends) for length in lengths]
    return [np.where(c < ends, mixed((total[c] - total[starts]) * down[starts] + np.uint64(1)), hashes) for c in cut], bounds
