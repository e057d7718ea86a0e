"""Splitting whole texts into words, and hashing words and word runs, by column.

Texts arrive as Arrow string columns. All words of a column are found and
hashed with array operations over its bytes; no Python loop visits a word.
Texts are worked through in blocks of about a megabyte, so a very long text
costs no more memory than its own bytes and word hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# One random number per byte value; the seed fixes the hashes for good.
_VALUES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

# Words between spaces, tabs and line ends.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
# Words of ASCII digits and letters and of everything beyond ASCII.
WORD_CHARACTERS = np.zeros(256, bool)
WORD_CHARACTERS[48:58] = WORD_CHARACTERS[97:123] = WORD_CHARACTERS[128:] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


_POWERS = _powers(1)


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers that makes every bit count."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text starts
    (with the end of the last). A null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def word_hashes(column: pa.Array, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and the words per text.

    ASCII letters are lower-cased first. ``characters`` tells which bytes a
    word consists of.
    """
    global _POWERS
    data, texts = text_bytes(column)
    n, hashes, counts = len(data), [], np.zeros(len(texts) - 1, np.int64)
    first = np.zeros(n + 1, bool)
    first[texts] = True
    at = 0
    while at < n:
        size = _BLOCK
        while True:  # a block ends where no word runs on
            block = LOWER[data[at:at + size]]
            inside = characters[block]
            begins = first[at:at + len(block) + 1]
            starts = inside.copy()
            starts[1:] &= ~inside[:-1] | begins[1:len(block)]
            if at + len(block) >= n:
                break
            breaks = np.flatnonzero(starts | ~inside)
            if len(breaks) and breaks[-1]:
                cut = int(breaks[-1])
                block, inside, starts = block[:cut], inside[:cut], starts[:cut]
                break
            size *= 2
        if len(_POWERS[0]) < len(block):
            _POWERS = _powers(max(_BLOCK, len(block)))
        sums = np.cumsum(np.where(inside, _VALUES[block] * _POWERS[0][:len(block)], np.uint64(0)))
        begin = np.flatnonzero(starts)
        if len(begin):
            before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
            upto = np.append(before[1:], sums[-1])
            hashes.append(mix((upto - before) * _POWERS[1][begin]))
            text = np.searchsorted(texts, begin + at, side="right") - 1
            counts += np.bincount(text, minlength=len(counts))
        at += len(block)
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def word_runs(hashes: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words inside a text, and the runs per text.

    A text of fewer words is one run as a whole; a text without words has none.
    """
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    begin = np.repeat(np.cumsum(counts) - counts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    size = np.repeat(np.minimum(counts, length), runs)
    h = np.zeros(len(begin), np.uint64)
    for k in range(length):
        more = size > k
        step = mix(h * np.uint64(3) + hashes[np.minimum(begin + k, max(len(hashes) - 1, 0))] + np.uint64(k + 1)) \
            if len(begin) else h
        h = step if more.all() else np.where(more, step, h)
    return h, runs


def small_batches(batches, texts: int = 1, most: int = 2 << 20):
    """The same rows in batches of at most ``most`` bytes of column ``texts``, or of
    one longer text, so that work on all words of a batch stays small."""
    for batch in batches:
        starts, a = text_bytes(batch.column(texts))[1], 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(starts, starts[a] + most, side="right")) - 1)
            yield batch.slice(a, b - a)
            a = b
