"""Hashed sets of word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from jobstream.llm.common import U64, constants, mix, text_slices

WORDS = 5
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
EXACT_BYTE = constants(256, 11)
FOLDED_BYTE = EXACT_BYTE[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = [np.ones(1, U64), np.ones(1, U64)]


def powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of them."""
    if len(_POWERS[0]) < n:
        size = 1 << (int(n) - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space; each text's first word.

    Exact on UTF-8 bytes, since ASCII bytes never occur inside other characters.
    """
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~SPACE[data]
    begins = np.zeros(n + 1, bool)
    begins[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | begins[1:]
    last = np.zeros(n + 1, bool)
    last[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_sums(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors that give the hash of any span of bytes.

    The hash of data[a:b] is (sums[b] - sums[a]) * factors[a]; ``values`` gives
    the number that stands for a byte.
    """
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, U64)
    # No byte is out of bounds; clipping spares the check.
    found = np.take(values, data, mode="clip")
    found *= up[: len(data)]
    np.cumsum(found, out=total[1:])
    return total, down


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word with A-Z lower-cased; returns hashes and offsets by text."""
    starts, ends, at = word_bounds(data, offsets)
    total, down = prefix_sums(data, FOLDED_BYTE)
    return mix((total[ends] - total[starts]) * down[starts]), at


def _sequence(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` words that start at each position."""
    value = np.full(len(at), length, U64)
    for i in range(length):
        value = value * U64(_BASE) + words[at + i]
    return mix(value)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    words, at = word_hashes(data, offsets)
    count = np.diff(at)
    value = _sequence(words, np.arange(max(0, len(words) - width + 1)), width)
    sets = []
    for first, n in zip(at[:-1].tolist(), count.tolist(), strict=True):
        if n >= width:
            found = np.sort(value[first : first + n - width + 1])
            keep = np.ones(len(found), bool)
            keep[1:] = found[1:] != found[:-1]
            sets.append(found[keep])
        else:
            sets.append(_sequence(words, np.array([first]), n) if n else np.zeros(0, U64))
    return sets


def column_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of every text of an Arrow string column, in order."""
    for _, data, offsets in text_slices(column):
        yield from shingle_sets(data, offsets)


def linked_forest(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Spanning forest of the sets whose Jaccard similarity is high enough.

    Two sets are linked if 100 * intersection >= percent * union. Each set
    that is reached looks only at those not reached yet, so a group of alike
    sets costs little more than one pass. Yields pairs of positions.
    """
    sizes = np.array([len(s) for s in sets])
    everything = np.concatenate(sets) if sets else np.zeros(0, U64)
    known, code = np.unique(everything, return_inverse=True)
    codes = np.split(code, np.cumsum(sizes)[:-1]) if len(sets) else []
    mark = np.zeros(len(known), np.int32)
    rest = np.flatnonzero(sizes > 0)
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        flat, packed_for = None, -1
        while reached and len(rest):
            x = reached.pop()
            if packed_for != len(rest):
                flat = np.concatenate([codes[y] for y in rest])
                heads = np.cumsum(sizes[rest]) - sizes[rest]
                packed_for = len(rest)
            mark[codes[x]] = 1
            common = np.add.reduceat(mark[flat], heads)
            mark[codes[x]] = 0
            near = 100 * common >= percent * (sizes[rest] + sizes[x] - common)
            if near.any():
                found = rest[near].tolist()
                yield from ((x, y) for y in found)
                reached += found
                rest = rest[~near]
