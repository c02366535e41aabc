"""Words, word shingles and MinHash values of many texts at once, on the UTF-8 bytes of an Arrow column.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII letters are lower-cased.
In UTF-8 every byte of a non-ASCII character is 0x80 or higher, so words can be cut on bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: Byte to byte: ASCII letters in lower case, word bytes as they are, every other byte a space.
FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)
_FOLD = np.frombuffer(FOLD, np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a public-domain finalizer)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def blocks(column: pa.Array, limit: int = 1 << 20):
    """Cut a text column into runs of whole texts of about `limit` bytes: (first row, bytes, offsets).

    A text longer than the limit is a run of its own. Null counts as empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and stop, the bounds of each text's words in that list, and running byte hashes."""
    folded = _FOLD[data]
    inside = np.zeros(len(folded) + 2, np.int8)
    inside[1:-1] = folded != 0x20
    edge = np.diff(inside)
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(folded))]
    cuts = np.unique(cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)])  # texts that touch inside a word
    starts, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if len(cuts):
        starts, stops = np.union1d(starts, cuts), np.union1d(stops, cuts)
    total = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(folded)), out=total[1:])
    return starts, stops, np.searchsorted(starts, offsets), total


def hash_runs(total: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run; equal bytes have equal hashes wherever they stand."""
    return mix((total[stops] - total[starts]) * _powers(_UNBASE, len(total))[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where the words of each text begin and end in that list."""
    starts, stops, bounds, total = cut_words(data, offsets)
    return hash_runs(total, starts, stops), bounds


def windows(words: np.ndarray, bounds: np.ndarray, sizes: set[int]):
    """All runs of each size that lie within one text: (size, where they start in the list of words, hashes)."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    h = np.zeros(len(words), np.uint64)
    for k in range(min(max(sizes, default=0), len(words))):
        h = h[:len(words) - k] * _BASE + words[k:]
        if k + 1 in sizes:
            at = np.flatnonzero(left[:len(h)] > k)
            yield k + 1, at, mix(h[at])


def shingles(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `n` words of each text, with the bounds of each text's hashes.

    A text of fewer words, but not none, is one shingle of all its words.
    """
    words, bounds = word_hashes(data, offsets)
    count = np.diff(bounds)
    size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    out_bounds = np.concatenate([[0], np.cumsum(size)])
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    text = np.repeat(np.arange(len(count)), size)
    at = np.arange(out_bounds[-1]) - out_bounds[text] + bounds[text]
    h = np.zeros(len(at), np.uint64)
    for k in range(n):
        word = padded[at + k]
        if k:
            word = np.where(at + k < bounds[text + 1], word, np.uint64(0))  # beyond a short text's end
        h = h * _BASE + word
    return mix(h), out_bounds


def minhashes(hashes: np.ndarray, bounds: np.ndarray, k: int, seed: int = 1) -> np.ndarray:
    """`k` MinHash values (uint32) of each text's shingles; a text without any has the largest value in all."""
    rng = np.random.default_rng(seed)
    odd = rng.integers(0, 1 << 31, k).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    add = rng.integers(0, 1 << 32, k).astype(np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    out = np.full((len(bounds) - 1, k), 0xFFFFFFFF, np.uint32)
    if len(full):
        short, starts = (hashes >> np.uint64(32)).astype(np.uint32), bounds[full]
        value = np.empty_like(short)
        for j in range(k):
            np.multiply(short, odd[j], out=value)
            np.add(value, add[j], out=value)
            out[full, j] = np.minimum.reduceat(value, starts)
    return out


def text_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each text's sequence of words, and its number of words."""
    words, bounds = word_hashes(data, offsets)
    count = np.diff(bounds)
    place = (np.arange(len(words)) - np.repeat(bounds[:-1], count)).astype(np.uint64)
    keys = np.zeros((len(count), 2), np.uint64)
    for i in range(2):
        total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words + (place * np.uint64(2) + np.uint64(i + 1)) * _BASE), out=total[1:])
        keys[:, i] = total[bounds[1:]] - total[bounds[:-1]]
    return keys.view(np.int64), count
