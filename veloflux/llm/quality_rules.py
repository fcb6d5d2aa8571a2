"""Quality rules for documents: repetition counts and an n-gram likelihood ratio.

The ratio compares how likely a document's n-grams (runs of four bytes) are in trusted text and in the corpus as a
whole. Both are multinomials over hashed n-grams: short ones, whose number hardly grows with the corpus, so two tables of fixed size
hold the counts of every document, and a document is scored where it is read. Every frequency is smoothed with the
corpus's own, so an n-gram that trusted text lacks weighs the same at every corpus size. The mean log ratio per n-gram
does not depend on a document's length.

Documents below a threshold are rejected. It lies ``slack`` below the ratio that all but ``reject_share`` of the trusted documents
reach when each is scored without its own counts, so good documents are kept at the same rate whatever the amount of trusted text.

Defined results for odd input: a NULL or empty text has no words and fails the base rules; repeated rows
are documents of their own; without trusted documents the base rules decide alone; an empty table gives an empty table. Columns
of the input whose names clash with those added here are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloflux.llm import words as W
from veloflux.llm.bit_table import maybe_wanted
from veloflux.llm.storage import briefly_stored, extended

GRAM_BYTES = 4
BUCKET_BITS = 18
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "log_ratio": "double", "base_failed": "boolean", "kept": "boolean",
}


class Ratios(NamedTuple):
    """How often each hashed n-gram occurs in the corpus and in its trusted part, and the least mean log ratio of a good document."""

    corpus: np.ndarray
    trusted: np.ndarray
    smoothing: float
    threshold: float


def trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``labels`` (doc_id, quality) marks as good."""
    # Ids are hashed, so both sides need the same type.
    doc_id = F.col("doc_id").try_cast(documents.schema["doc_id"].dataType).alias("doc_id")
    good = labels.where("quality = 1").select(doc_id).distinct()
    likely = maybe_wanted(documents, F.xxhash64("doc_id"), good.select(F.xxhash64("doc_id").alias("hash")))
    # The labels grow with the corpus, so they are never sent whole to every task. An inner join,
    # since Spark moves a semi join below the one before it and then shuffles every text.
    return likely.join(good.hint("merge"), "doc_id").select(*documents.columns)


def likelihood_ratios(documents: DataFrame, trusted: DataFrame, smoothing: float = 0.05, reject_share: float = 0.01, slack: float = 0.05) -> Ratios:
    """Count the n-grams of all ``documents`` and of the ``trusted`` ones among them, and set the threshold.

    ``smoothing`` times the trusted text, spread like the corpus, is added to it.
    """
    # Read twice, and finding it may take a shuffle.
    with briefly_stored(trusted.select("text"), "trusted-text") as texts:
        ratios = Ratios(_gram_counts(documents), _gram_counts(texts), smoothing, 0.0)
        least = _ratios_of_others(texts, ratios).select(F.percentile_approx("ratio", F.lit(reject_share), F.lit(10_000))).first()[0]
    return ratios._replace(threshold=-np.inf if least is None else least - slack)


def judge(documents: DataFrame, ratios: Ratios) -> DataFrame:
    """``documents`` with the MEASURES; kept is the verdict. The ``ratios`` are those of a corpus that holds the documents."""
    documents = documents.drop(*MEASURES)
    shared = documents.sparkSession.sparkContext.broadcast((_log_ratios(ratios.corpus, ratios.trusted, ratios), ratios.threshold))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, threshold = shared.value
        for batch, texts in W.slices(batches):
            found = _measures(texts)
            sums = np.concatenate([[0.0], np.cumsum(logs[_grams(texts.data)])])
            count = np.maximum(np.diff(texts.bounds) - GRAM_BYTES + 1, 0)
            start = np.minimum(texts.bounds[:-1], len(sums) - 1)
            # Rounded, so that the texts around a document do not show.
            found["log_ratio"] = np.round((sums[np.minimum(start + count, len(sums) - 1)] - sums[start]) / np.maximum(count, 1), 6)
            found["base_failed"] = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
            found["kept"] = ~found["base_failed"] & (found["log_ratio"] >= threshold)
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {name: pa.array(found[name]) for name in MEASURES})

    return documents.mapInArrow(measure, extended(documents, ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())))


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of every n-gram of a slice, those across the edge of two texts included."""
    count = max(len(data) - GRAM_BYTES + 1, 0)
    grams = np.zeros(count, np.uint32)
    for step in range(GRAM_BYTES):
        grams = (grams << np.uint32(8)) | data[step : step + count]
    grams *= np.uint32(0x9E3779B1)
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x85EBCA77)
    return grams >> np.uint32(32 - BUCKET_BITS)


def _gram_counts(documents: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts; a task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for _, texts in W.slices(batches):
            grams = _grams(texts.data)
            inside = np.ones(len(grams), bool)
            for step in range(1, GRAM_BYTES):
                across = texts.bounds[1:-1] - step
                inside[across[(across >= 0) & (across < len(grams))]] = False
            total += np.bincount(grams[inside], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": pa.array(used, pa.int32()), "n": total[used]})

    rows = documents.select("text").mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << BUCKET_BITS)
    counts[rows["gram"]] = rows["n"]
    return counts


def _log_ratios(corpus: np.ndarray, trusted: np.ndarray, ratios: Ratios, left_out: int = 0) -> np.ndarray:
    """Log of trusted over corpus frequency, given counts from which ``left_out`` n-grams were taken."""
    corpus_total, trusted_total = ratios.corpus.sum() - left_out, ratios.trusted.sum() - left_out
    if trusted_total <= 0:
        return np.zeros(len(corpus))
    share = trusted / np.maximum(corpus, 1) * (corpus_total / trusted_total)
    return np.log((share + ratios.smoothing) / (1 + ratios.smoothing))


def _ratios_of_others(trusted: DataFrame, ratios: Ratios) -> DataFrame:
    """The mean log ratio of every trusted document that has n-grams, by the counts of all others."""
    shared = trusted.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in W.slices(batches):
            grams = _grams(texts.data)
            own = [grams[start : max(stop - GRAM_BYTES + 1, start)] for start, stop in zip(texts.bounds, texts.bounds[1:])]
            yield pa.RecordBatch.from_pydict({"ratio": pa.array([_ratio_of_others(found, shared.value) for found in own if len(found)], pa.float64())})

    return trusted.mapInArrow(score, "ratio double")


def _ratio_of_others(grams: np.ndarray, ratios: Ratios) -> float:
    """The mean log ratio of a trusted document by the counts of all others."""
    kinds, times = np.unique(grams, return_counts=True)
    logs = _log_ratios(ratios.corpus[kinds] - times, ratios.trusted[kinds] - times, ratios, len(grams))
    return float((logs * times).sum() / len(grams))


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _measures(texts: W.Texts) -> dict[str, np.ndarray]:
    data, bounds = texts
    rows = len(bounds) - 1
    words = W.find_words(texts)
    hashes = W.run_hashes(data, words.starts, words.ends, fold=False)
    inside = W.IS_WORD[data] & ((data & 0xC0) != 0x80)

    repeated = np.zeros(len(hashes) + 5, np.int64)
    window_owner, windows = W.windows(hashes, words.first, 5)
    place = np.flatnonzero(W.owners(words.first)[: max(len(hashes) - 4, 0)] == W.owners(words.first)[4:])
    again = place[_copies(window_owner, windows)[0]]
    np.add.at(repeated, again, 1)
    np.add.at(repeated, again + 5, -1)
    covered = np.cumsum(repeated)[: len(hashes)] > 0

    word_owner = W.owners(words.first)
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, words.starts)
    opens = np.ones(len(line), bool)
    opens[1:] = (line[1:] != line[:-1]) | (word_owner[1:] != word_owner[:-1])
    line, line_owner = line[opens], word_owner[opens]
    starts = np.maximum(np.concatenate([[0], breaks + 1])[line], bounds[line_owner])
    ends = np.minimum(np.concatenate([breaks, [len(data)]])[line], bounds[line_owner + 1])
    later = _copies(line_owner, W.run_hashes(data, starts, ends, fold=False))[1]
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(inside, bounds),
        "n_symbols": _per_text(SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(line_owner[later], minlength=rows),
        "n_repeat_words": _per_text(covered, words.first),
    }


def _copies(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the values that occur more than once in their text, and of those with an equal one before them."""
    order = np.lexsort((values, owner))
    same = (values[order][1:] == values[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated, later = np.zeros((2, len(values)), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    later[order[1:][same]] = True
    return repeated, later
