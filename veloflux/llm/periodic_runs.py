"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of successive words with a smallest period q (words q apart are equal) that holds at least
``min_repeats`` periods and ``min_words`` words, and that no neighbouring word extends. Broken generators and scraped
counters leave such stretches; keeping one period and dropping the rest keeps what they say.

Runs are found as maximal pairs. The suffixes of a text are sorted by their words, and neighbours in that order share a number
of words (LCP). These numbers nest the suffixes into intervals, which are closed from the deepest up. Two suffixes that meet
when an interval of depth d closes share exactly d words; if the words before them differ too, the pair is maximal:
neither end can be extended. A maximal pair at distance q that shares at least (min_repeats - 1) * q words is a run
of q + d words. Between the two places of a run with smallest period q the shared words do not occur again, so each suffix is
compared only with its neighbours in the other part of the interval, and small parts are merged into large ones.

Defined results for odd input: a NULL or empty text has no words and no runs; repeated rows are documents of their own; an
empty table gives an empty table. Columns of the input whose names clash with those added here are replaced.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from veloflux.llm import words as W
from veloflux.llm.storage import extended

RUN = "struct<start:long,length:long,period:long>"
ADDED = f"runs array<{RUN}>, strongest {RUN}, collapsed string"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def periodic_runs(documents: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """``documents`` with their runs, the strongest one, and collapsed, the words that are left.

    runs lists start (word number from 0), length and period by start, then period. strongest is the run with the greatest
    length / period (ties: smallest start, then period), NULL without runs. collapsed has the words that no run
    holds after its first period, joined by single spaces. ``min_repeats`` must be 3 or more.
    """
    if min_repeats < 3:
        raise ValueError("runs of fewer than three periods are not supported")
    documents = documents.drop("runs", "strongest", "collapsed")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in W.slices(batches):
            words = W.find_words(texts)
            runs = _runs(W.run_hashes(texts.data, words.starts, words.ends, fold=False), words.first, min_repeats, min_words)
            listed = [[dict(zip(("start", "length", "period"), run)) for run in runs.get(row, [])] for row in range(batch.num_rows)]
            strongest = [max(found, key=_strength, default=None) for found in listed]
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {
                "runs": pa.array(listed, pa.list_(RUN_TYPE)), "strongest": pa.array(strongest, RUN_TYPE), "collapsed": _collapsed(texts, words, runs)
            })

    return documents.mapInArrow(find, extended(documents, ADDED))


def _strength(run: dict[str, int]) -> tuple[Fraction, int, int]:
    return Fraction(run["length"], run["period"]), -run["start"], -run["period"]


def _runs(hashes: np.ndarray, first: np.ndarray, min_repeats: int, min_words: int) -> dict[int, list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text that has any, by start, then period."""
    # The fewest words that the two suffixes of a run share.
    least = min(max(min_words - period, (min_repeats - 1) * period) for period in range(1, min_words + 1))
    owner, windows = W.windows(hashes, first, least)
    order = np.lexsort((windows, owner))
    again = (windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    # Only texts that repeat a window of that size can have runs.
    rows = np.unique(owner[order[1:][again]])
    if not len(rows):
        return {}
    sizes = np.diff(first)[rows]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    source = np.repeat(first[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
    hashes, stops = hashes[source], np.repeat(bounds[1:], sizes)
    places = _suffixes(W.mix(hashes + stops.astype(np.uint64) * _STEP), stops)
    shared = _shared_words(hashes, stops, places[:-1], places[1:], least)

    before = np.concatenate([[0], hashes[:-1]])
    opening = np.zeros(len(hashes), bool)
    opening[bounds[:-1]] = True
    found: dict[tuple[int, int], int] = {}
    deep = np.flatnonzero(shared >= least)
    for group in np.split(deep, np.flatnonzero(np.diff(deep) > 1) + 1):
        members = places[group[0] : group[-1] + 2]
        classes = dict(zip(members.tolist(), before[members].tolist()))
        classes |= {place: -1 for place in members[opening[members]].tolist()}
        for start, length, period in _maximal_pairs(members.tolist(), shared[group].tolist(), classes, min_repeats, min_words):
            # A run also repeats at multiples of its period.
            found[start, length] = min(period, found.get((start, length), period))
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for (start, length), period in found.items():
        text = int(np.searchsorted(bounds, start, "right")) - 1
        runs.setdefault(int(rows[text]), []).append((start - int(bounds[text]), length, period))
    return {row: sorted(spans, key=lambda run: (run[0], run[2])) for row, spans in runs.items()}


def _suffixes(keys: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All suffixes, ordered by their words; ``stops`` has the end of each suffix. Words of different texts have different keys.

    Prefix doubling: suffixes in order of their first k words are put in order of their first 2k, as long as some are equal.
    """
    order = np.argsort(keys, kind="stable")
    opens = np.concatenate([[0], np.flatnonzero(np.diff(keys[order])) + 1])
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.repeat(opens, np.diff(opens, append=len(keys)))
    known, unsure = 1, np.arange(len(keys))
    while True:
        ranks = rank[order[unsure]]
        same = ranks[1:] == ranks[:-1]
        unsure = unsure[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        if not len(unsure):
            return order
        places = order[unsure]
        then = places + known
        follow = np.where(then < stops[places], rank[np.minimum(then, len(keys) - 1)], -1)
        by = np.lexsort((follow, rank[places]))
        places, follow = places[by], follow[by]
        order[unsure] = places
        new = np.ones(len(places), bool)
        new[1:] = (rank[places][1:] != rank[places][:-1]) | (follow[1:] != follow[:-1])
        rank[places] = unsure[new][np.cumsum(new) - 1]
        known *= 2


def _shared_words(hashes: np.ndarray, stops: np.ndarray, left: np.ndarray, right: np.ndarray, least: int) -> np.ndarray:
    """How many words the suffixes at ``left`` and ``right`` share; 0 if fewer than ``least``."""
    powers = np.full(len(hashes) + 1, _STEP)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    low, high = np.minimum(left, right), np.maximum(left, right)
    room = np.where(stops[low] == stops[high], stops[high] - high, 0)

    def equal(pairs: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
        a, b = low[pairs] + start, high[pairs] + start
        return (sums[a + size] - sums[a]) * powers[b - a] == sums[b + size] - sums[b]

    shared = np.zeros(len(left), np.int64)
    pairs = np.flatnonzero(room >= least)
    pairs = pairs[equal(pairs, shared[pairs], least)]
    shared[pairs] = least
    size = 1 << int(room.max(initial=1)).bit_length()
    while size:
        fits = pairs[shared[pairs] + size <= room[pairs]]
        shared[fits[equal(fits, shared[fits], size)]] += size
        size //= 2
    return shared


def _maximal_pairs(
    places: list[int], shared: list[int], classes: dict[int, int], min_repeats: int, min_words: int
) -> list[tuple[int, int, int]]:
    """Runs among suffixes in word order; ``shared`` has the words that each shares with the next, ``classes`` the word before each."""
    found = []

    def merged(few: list[int], many: list[int], depth: int) -> list[int]:
        if len(few) > len(many):
            few, many = many, few
        for place in few:
            at = bisect(many, place)
            for other in many[max(at - 1, 0) : at + 1]:
                period = abs(place - other)
                if (min_repeats - 1) * period <= depth >= min_words - period and classes[place] != classes[other]:
                    found.append((min(place, other), depth + period, period))
        if len(few) == 1:
            insort(many, few[0])
        else:
            many += few
            many.sort()
        return many

    # Open intervals, from the shallowest to the deepest, each with its suffixes so far in text order.
    intervals: list[tuple[int, list[int]]] = []
    for place, depth in zip(places, [*shared, 0]):
        here = [place]
        while intervals and intervals[-1][0] >= depth:
            closing, earlier = intervals.pop()
            here = merged(here, earlier, closing)
            if closing == depth:
                break
        intervals.append((depth, here))
    return found


def _collapsed(texts: W.Texts, words: W.Words, runs: dict[int, list[tuple[int, int, int]]]) -> pa.Array:
    """The texts' words without those that a run holds after its first period, joined by single spaces."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    for row, spans in runs.items():
        for start, length, period in spans:
            change[words.first[row] + start + period] += 1
            change[words.first[row] + start + length] -= 1
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    owner = W.owners(words.first)[kept]
    opens = np.ones(len(kept), bool)
    opens[1:] = owner[1:] != owner[:-1]
    # Every word but a text's first one stands behind a blank, which becomes the space before it.
    begins = words.starts[kept] - ~opens
    edges = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(edges, begins, 1)
    np.add.at(edges, words.ends[kept], -1)
    data = texts.data.copy()
    data[begins[~opens]] = 32
    sizes = np.bincount(owner, words.ends[kept] - begins, len(words.first) - 1)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    chosen = data[np.cumsum(edges[:-1]) > 0]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(chosen)).cast(pa.string())
