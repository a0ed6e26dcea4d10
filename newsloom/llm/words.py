"""Vectorised views of the words, lines and shingles of whole Arrow text columns.

A word is a maximal run of characters other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return). All work is done on the
UTF-8 bytes of many texts at once, so a batch costs a few numpy passes whatever the number
of texts in it. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled in one go; a longer single text is handled whole.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Letters A-Z folded, and a space in place of every ASCII character but letters and digits.
_TERM = np.array([b if chr(b).isalnum() or b > 127 else 32 for b in _LOWER], np.uint8)
_BYTE_VALUES = np.random.default_rng(20_240_101).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        size = max(CHUNK_BYTES + 1, n + 1)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``n`` positions in a running sum, and their inverses."""
    return _powers_of(_BASE, n)[:n], _powers_of(_BASE_INVERSE, n)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, end row, UTF-8 bytes, offsets of the rows in them); a null text
    counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if n == 0:
        return
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a run of texts: byte spans, owning row (from 0) and words per row."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    per_row: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find the words of every row; ``lower`` folds the letters A-Z first."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside[:-1] & ~before[:-1])
    after = inside.copy()
    after[offsets] = False
    ends = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    return Words(data, offsets, starts, ends, row, np.bincount(row, minlength=len(offsets) - 1))


def find_terms(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the runs of letters, digits and non-ASCII characters of every row, A-Z folded."""
    return find_words(_TERM[data], offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, from one running sum over the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    weights, inverse = powers(len(data))
    np.cumsum(_BYTE_VALUES[data] * weights, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive items; runs may cross rows."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mixed(out)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each row, end to end.

    Returns (hashes, offsets by row). A row with fewer words has its whole word sequence
    as its only shingle; a row without words has none.
    """
    hashes, per_row = words.hashes(), words.per_row
    first = np.concatenate([[0], np.cumsum(per_row)])
    windows = window_hashes(hashes, size)
    counts = np.where(per_row >= size, per_row - size + 1, (per_row > 0).astype(np.int64))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(offsets[-1], np.uint64)
    whole = words.row[: len(windows)] == words.row[size - 1 :][: len(windows)]
    long_rows = np.repeat(per_row >= size, counts)
    out[long_rows] = windows[whole]
    for r in np.flatnonzero((per_row > 0) & (per_row < size)):
        own = hashes[first[r] : first[r + 1]]
        out[offsets[r]] = window_hashes(own, len(own))[0]
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        out[a:b].sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[offsets[:-1][counts > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return out[fresh], kept[offsets]


def counts_between(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of set positions of ``mask`` in each span."""
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[ends] - sums[starts]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order by key, and whether each place in it repeats the one before."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    again = np.zeros(len(keys), bool)
    again[1:] = ordered[1:] == ordered[:-1]
    return order, again


def repeated_words(words: Words, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that its text holds twice or more."""
    covered = np.zeros(len(words.row) + 1, np.int64)
    windows = window_hashes(words.hashes(), size)
    own = np.flatnonzero(words.row[: len(windows)] == words.row[size - 1 :][: len(windows)])
    order, again = _repeats(windows[own] ^ mixed(words.row[own].astype(np.uint64)))
    again[:-1] |= again[1:]
    found = own[order[again]]
    np.add.at(covered, found, 1)
    np.add.at(covered, found + size, -1)
    return np.cumsum(covered)[:-1] > 0


@dataclass
class Lines:
    """Lines of a run of texts that hold a word: byte spans, word ranges, owning row."""

    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray
    n_words: np.ndarray
    row: np.ndarray
    seen: np.ndarray


def find_lines(words: Words) -> Lines:
    """Split every row at line feeds; ``seen`` marks lines equal to an earlier one of the row."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.concatenate([words.offsets[:-1], breaks + 1])
    row = np.concatenate([np.arange(len(words.offsets) - 1), np.searchsorted(words.offsets, breaks, "right") - 1])
    order = np.lexsort((starts, row))
    starts, row = starts[order], row[order]
    ends = words.offsets[row + 1].copy()
    same = row[1:] == row[:-1]
    ends[:-1][same] = starts[1:][same] - 1
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    full = last > first
    starts, ends, row, first, last = starts[full], ends[full], row[full], first[full], last[full]
    order, again = _repeats(span_hashes(words.data, starts, ends) ^ mixed(row.astype(np.uint64)))
    seen = np.zeros(len(row), bool)
    seen[order] = again
    return Lines(starts, ends, first, last - first, row, seen)
