"""Language identification with unigram pieces, summed over all segmentations.

Each language is a distribution over the pieces of a fixed public vocabulary. A word can be cut
into pieces in many ways; its probability in a language is the sum over all cuts, which a forward
pass over its characters gives. A text's probability is the product over its words. A word of more than
``STRETCH`` characters, such as a sentence written without spaces, is taken in stretches of that length.

Training counts pieces by their expected number over the cuts of every training word, with all
pieces equally likely at first. It takes a bounded number of documents of each language. The passes run over all
distinct words of a slice of texts at once, one character position after the other, and each worker keeps the results
for recent words.

Defined results for odd input: texts that are NULL or have no letter get 'und' and score 0; equal probabilities
go to the first language in alphabetical order; without training texts all is 'und'; repeated rows are documents of
their own; an empty table gives an empty table. Columns of the input whose names clash with those added are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloflux.llm import words as W
from veloflux.llm.storage import extended

START = "▁"
STRETCH = 32
UNKNOWN = 1e-7
# Every character multiplies a chance by this, so that long products neither vanish nor overflow.
GAIN = 1e3
CACHE_BYTES = 32 << 20
LETTER = r"\p{L}"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(model_file: str) -> list[str]:
    """The pieces of a SentencePiece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


class Languages(NamedTuple):
    """Piece probabilities per language."""

    names: list[str]
    pieces: list[str]
    chances: np.ndarray


def train(documents: DataFrame, pieces: list[str], smoothing: float = 0.5, language_rows: int = 5000) -> Languages:
    """Learn from about ``language_rows`` documents of each ``lang``, or all if there are fewer."""
    rows = documents.where("lang is not null and text is not null")
    share = rows.groupBy("lang").count().select("lang", (language_rows / F.col("count")).alias("share_"))
    # An even share of the ids' hashes; rows without an id are told apart by their text.
    place = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(1_000_000)) / 1_000_000
    rows = rows.join(F.broadcast(share), "lang").where(place < F.col("share_")).select("lang", "text")
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, totals = _Lattice(shared.value), {}
        for batch, texts in W.slices(_lowered(batches)):
            words = W.find_words(texts)
            distinct, sample, which = _distinct(texts, words)
            langs = batch.column("lang").to_pylist()
            names = sorted(set(langs))
            owner = np.array([names.index(lang) for lang in langs])[W.owners(words.first)]
            times = np.stack([np.bincount(which[owner == code], minlength=len(distinct)) for code in range(len(names))])
            for name, total in zip(names, lattice.expected(texts, words, sample, times.astype(float))):
                totals[name] = totals.get(name, 0) + total
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "piece": used.astype(np.int32), "n": total[used]})

    counts = rows.mapInArrow(count, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(pieces), len(names)), smoothing)
    table[counts["piece"], counts["lang"].map({name: i for i, name in enumerate(names)}).astype(int)] += counts["n"]
    return Languages(names, pieces, table / table.sum(0) if names else table)


def identify(documents: DataFrame, languages: Languages) -> DataFrame:
    """``documents`` with lang_pred and score, the probability of that language if all are equally likely beforehand."""
    documents = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(languages)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.names, "und"], object)
        known = _Known(_Lattice(model.pieces), model.chances)
        for source in batches:
            done = 0
            for batch, texts in W.slices(_lowered(iter([source]))):
                words = W.find_words(texts)
                distinct, sample, which = _distinct(texts, words)
                logs = known.log_chances(distinct, texts, words, sample)
                sums = np.concatenate([np.zeros((1, len(model.names))), np.cumsum(logs[which], axis=0)])
                total = sums[words.first[1:]] - sums[words.first[:-1]]
                lettered = pc.match_substring_regex(pc.fill_null(batch.column("text"), ""), LETTER)
                sure = np.array(lettered, bool) & bool(model.names)
                best, chance = np.full(batch.num_rows, len(model.names)), np.zeros(batch.num_rows)
                if sure.any():
                    best[sure] = total[sure].argmax(1)
                    chance[sure] = 1 / np.exp(total[sure] - total[sure].max(1, keepdims=True)).sum(1)
                rows = source.slice(done, batch.num_rows)
                done += batch.num_rows
                columns = {name: rows.column(name) for name in rows.schema.names}
                yield pa.RecordBatch.from_pydict(columns | {"lang_pred": pa.array(names[best], pa.string()), "score": chance})

    return documents.mapInArrow(score, extended(documents, "lang_pred string, score double"))


def _lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pc.utf8_lower(batch.column("text")))


def _distinct(texts: W.Texts, words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, ascending, an example of each, and each word's index among them."""
    hashes = W.run_hashes(texts.data, words.starts, words.ends, fold=False)
    return np.unique(hashes, return_index=True, return_inverse=True)


class _Edges(NamedTuple):
    """Pieces of stretches, by the place of their end inside the stretch; ``steps`` has where each place begins among them.

    ``start`` and ``end`` count characters, the end exclusive; piece -1 is an unknown character.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    steps: np.ndarray


class _Lattice:
    """All ways to cut words into pieces; a character outside the vocabulary is a piece of its own."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self.longest = min(max(map(len, pieces), default=1), STRETCH + 1)
        codes = [np.frombuffer(piece.encode("utf-32-le"), np.uint32) for piece in pieces]
        keys = np.array([_spread(self._hash(code)) for code in codes], np.uint64)
        self.ids = np.argsort(keys)
        self.keys = keys[self.ids]
        # Most runs of characters are no piece; a bit per hash prefix tells that at once.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys >> np.uint64(44)] = True

    @staticmethod
    def _hash(codes: np.ndarray) -> np.uint64:
        found = np.zeros(1, np.uint64)
        for code in codes:
            found = found * _BASE + code + np.uint64(1)
        return found[0]

    def stretches(self, texts: W.Texts, words: W.Words, sample: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters of the sampled words, each after a start mark; where each stretch begins, and the word that it belongs to."""
        lengths = words.ends[sample] - words.starts[sample]
        begins = np.concatenate([[0], np.cumsum(lengths + 1)])
        place = np.arange(begins[-1]) - np.repeat(begins[:-1], lengths + 1)
        # The byte before a word, or any other, gives way to a line break, which no word holds.
        data = texts.data[np.maximum(np.repeat(words.starts[sample], lengths + 1) + place - 1, 0)]
        data[begins[:-1]] = 10
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).copy()
        marks = np.flatnonzero(codes == 10)
        codes[marks] = ord(START)
        sizes = np.diff(marks, append=len(codes))
        parts = -(-sizes // STRETCH)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        return codes, np.repeat(marks, parts) + part * STRETCH, np.repeat(np.arange(len(sample)), parts)

    def edges(self, codes: np.ndarray, begins: np.ndarray) -> _Edges:
        limits = np.repeat(np.append(begins[1:], len(codes)), np.diff(begins, append=len(codes)))
        offset = np.arange(len(codes)) - np.repeat(begins, np.diff(begins, append=len(codes)))
        room = limits - np.arange(len(codes))
        starts, ends, pieces = [], [], []
        at, hashes = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for size in range(1, self.longest + 1):
            inside = room[at] >= size
            at, hashes = at[inside], hashes[inside]
            hashes = hashes * _BASE + codes[at + size - 1] + np.uint64(1)
            keys = _spread(hashes)
            likely = np.flatnonzero(self.seen[keys >> np.uint64(44)])
            near = np.minimum(np.searchsorted(self.keys, keys[likely]), self.size - 1)
            piece = np.full(len(at), -1)
            hit = self.keys[near] == keys[likely] if self.size else np.zeros(0, bool)
            piece[likely[hit]] = self.ids[near[hit]]
            used = np.arange(len(at)) if size == 1 else np.flatnonzero(piece >= 0)
            starts.append(at[used])
            ends.append(at[used] + size)
            pieces.append(piece[used])
        start, end, piece = map(np.concatenate, (starts, ends, pieces))
        last = offset[end - 1]
        order = np.argsort(last, kind="stable")
        return _Edges(start[order], end[order], piece[order], np.searchsorted(last[order], np.arange(STRETCH + 1)))

    def log_chances(self, texts: W.Texts, words: W.Words, sample: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log probability of each sampled word in each language."""
        codes, begins, word = self.stretches(texts, words, sample)
        edges = self.edges(codes, begins)
        weights = np.vstack([chances, np.full((1, chances.shape[1]), UNKNOWN)])[edges.piece] * GAIN ** (edges.end - edges.start)[:, None]
        stops = np.append(begins[1:], len(codes))
        sizes = stops - begins
        reached = self._pass(edges.start, edges.end, weights, edges.steps, begins, len(codes))
        logs = np.log(reached[stops - 1]) - (sizes * np.log(GAIN))[:, None]
        return np.stack([np.bincount(word, column, len(sample)) for column in logs.T], axis=1) if len(logs.T) else np.zeros((len(sample), 0))

    @staticmethod
    def _pass(start: np.ndarray, end: np.ndarray, weights: np.ndarray, steps: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
        """Summed products of weights over all ways from the begin of a stretch to behind each of its characters."""
        reached = np.zeros((size, weights.shape[1]))
        first = np.zeros(size + 1, bool)
        first[begins] = True
        for low, high in zip(steps, steps[1:]):
            if low == high:
                break
            part = slice(low, high)
            before = np.where(first[start[part]][:, None], 1.0, reached[start[part] - 1]) * weights[part]
            for language in range(weights.shape[1]):
                np.add.at(reached[:, language], end[part] - 1, before[:, language])
        return reached

    def expected(self, texts: W.Texts, words: W.Words, sample: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected, if every cut into n pieces has weight V ** -n; one row per row of ``times`` (word counts)."""
        codes, begins, word = self.stretches(texts, words, sample)
        if not len(codes):
            return np.zeros((len(times), self.size))
        edges = self.edges(codes, begins)
        weights = (np.where(edges.piece >= 0, 1 / self.size, UNKNOWN) * GAIN ** (edges.end - edges.start))[:, None]
        ahead = self._pass(edges.start, edges.end, weights, edges.steps, begins, len(codes))[:, 0]
        stops = np.append(begins[1:], len(codes))
        # The same pass from the other end: characters are numbered backwards.
        from_end = np.repeat(stops, stops - begins)[edges.start] - edges.start - 1
        order = np.argsort(from_end, kind="stable")
        mirrored = len(codes) - edges.end[order], len(codes) - edges.start[order]
        steps = np.searchsorted(from_end[order], np.arange(STRETCH + 1))
        behind = self._pass(*mirrored, weights[order], steps, len(codes) - stops, len(codes))[:, 0]

        is_begin, is_stop = np.zeros((2, len(codes) + 1), bool)
        is_begin[begins], is_stop[stops] = True, True
        before = np.where(is_begin[edges.start], 1.0, ahead[edges.start - 1])
        after = np.where(is_stop[edges.end], 1.0, behind[np.minimum(len(codes) - edges.end - 1, len(codes) - 1)])
        stretch = np.searchsorted(begins, edges.start, "right") - 1
        share = before * weights[:, 0] * after / ahead[stops - 1][stretch]
        named = edges.piece >= 0
        owner = word[stretch[named]]
        return np.stack([np.bincount(edges.piece[named], share[named] * row[owner], self.size) for row in times])


class _Known:
    """Log chances of words, kept for those seen lately up to CACHE_BYTES."""

    def __init__(self, lattice: _Lattice, chances: np.ndarray):
        self.lattice, self.chances = lattice, chances
        self.keys, self.logs = np.zeros(0, np.uint64), np.zeros((0, chances.shape[1]))

    def log_chances(self, distinct: np.ndarray, texts: W.Texts, words: W.Words, sample: np.ndarray) -> np.ndarray:
        """Log chances of the ``distinct`` words (ascending hashes); ``sample`` has an example of each."""
        at = np.searchsorted(self.keys, distinct)
        old = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        old[inside] = self.keys[at[inside]] == distinct[inside]
        found = np.zeros((len(distinct), self.chances.shape[1]))
        found[old] = self.logs[at[old]]
        if not old.all():
            found[~old] = self.lattice.log_chances(texts, words, sample[~old], self.chances)
            if self.logs.nbytes + self.keys.nbytes > CACHE_BYTES:
                self.keys, self.logs = distinct, found
            else:
                keys = np.concatenate([self.keys, distinct[~old]])
                order = np.argsort(keys, kind="stable")
                self.keys, self.logs = keys[order], np.concatenate([self.logs, found[~old]])[order]
        return found


def _spread(hashes: np.ndarray) -> np.ndarray:
    return W.mix(np.array(hashes, np.uint64, copy=True))
