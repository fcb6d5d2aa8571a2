"""Vectorised hashing of words, lines and shingles in Arrow text columns.

Words are maximal runs of bytes other than ASCII white space (space and
0x09-0x0D). A run of bytes b is hashed as the polynomial sum(T[b[i]] * R**i) modulo
2**64 with random odd-looking values T, so every run of a batch comes out of one
cumulative sum, without a Python object per word. Equal runs have equal hashes on
every machine; different ones collide with a probability near 2**-63.

Functions that map over a Spark partition take its Arrow batches in slices of
a few MB (``slices``), so memory does not depend on the number of rows in a
batch, only on the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240229)
_EXACT = _random.integers(1, 2**63, (2, 256), dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[:, 65:91] = _EXACT[:, 97:123]
IS_WORD = np.ones(256, bool)
IS_WORD[[32, *range(9, 14)]] = False
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Texts(NamedTuple):
    """The bytes of a slice of texts; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice: their byte ranges, and first[i] = index of text i's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with about SLICE_BYTES of text; NULL texts count as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
            low, high = int(bounds[row]), int(bounds[end])
            yield batch.slice(row, end - row), Texts(data[low:high], bounds[row : end + 1] - low)
            row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (in place)."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def find_words(texts: Texts, is_word: np.ndarray = IS_WORD) -> Words:
    """Maximal runs of bytes that ``is_word``, a table of 256 flags, counts as part of a word."""
    data, bounds = texts
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[1:-1]
    begins[edges] = inside[edges]
    finishes = ~inside
    finishes[edges] = True
    finishes[0] = False
    finishes[1:] &= inside[:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes), np.searchsorted(starts, bounds))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool, wide: bool = False) -> np.ndarray:
    """uint64 hash of each byte run [start, end); ``fold`` treats A-Z as a-z, ``wide`` gives a second, independent hash."""
    if len(_powers["up"]) < len(data):
        size = 1 << int(len(data) - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = (_FOLDED if fold else _EXACT)[int(wide)][data]
    terms *= _powers["up"][: len(data)]
    np.cumsum(terms, out=sums[1:])
    found = sums[ends] - sums[starts]
    found *= _powers["down"][np.minimum(starts, max(len(data) - 1, 0))]
    return mix(found)


def owners(first: np.ndarray) -> np.ndarray:
    """The text index of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``size`` successive words inside one text, in text order."""
    owner = owners(first)
    if len(hashes) < size:
        return owner[:0], hashes[:0]
    count = len(hashes) - size + 1
    joined = hashes[:count].copy()
    for step in range(1, size):
        joined *= np.uint64(_BASE)
        joined += hashes[step : step + count]
        joined ^= joined >> np.uint64(29)
    whole = owner[:count] == owner[size - 1 :]
    return owner[:count][whole], mix(joined[whole])


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every text's distinct ``size``-word shingles, words lower-cased (A-Z).

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    Rows come sorted by text, then hash.
    """
    words = find_words(texts)
    hashes = run_hashes(texts.data, words.starts, words.ends, fold=True)
    owner, found = windows(hashes, words.first, size)
    counts = np.diff(words.first)
    for short in range(1, size):
        of_length = np.flatnonzero(counts == short)
        if len(of_length):
            joined = np.full(len(of_length), short, np.uint64)
            for step in range(short):
                joined *= np.uint64(_BASE)
                joined += hashes[words.first[of_length] + step]
                joined ^= joined >> np.uint64(29)
            owner, found = np.concatenate([owner, of_length]), np.concatenate([found, mix(joined)])
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], found[new]


def int64_lists(first: np.ndarray, values: np.ndarray) -> pa.Array:
    """Arrow list column: row i holds values[first[i]:first[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64), pa.int64()))
