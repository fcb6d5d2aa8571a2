"""Licences that texts name or quote, by ordered signature rules.

Each text is read as lower-case words. Hundreds of patterns (``license_rules``) could match, but each needs one of its
keywords, so a text is searched only by the rules whose keyword it holds as a word; most texts are not searched
at all. Detections are then taken in order of priority, and one that lies inside an earlier detection is
dropped: "GNU Lesser General Public License" is no mention of the GPL. Fixed phrases stand whatever else is found.

Defined results for odd input: a NULL or empty text has no words and no detections; repeated rows are documents of their own;
an empty table gives an empty table. Columns of the input whose names clash with those added here are replaced.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from veloflux.llm import words as W
from veloflux.llm.license_rules import PHRASES, SIGNATURES, Rule
from veloflux.llm.storage import extended

DETECTION = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("strength", pa.float64())])
FOUND = "array<struct<label:string,first_word:long,last_word:long,strength:double>>"
# Words are letters, digits and everything outside ASCII.
IS_WORD = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


def licenses(documents: DataFrame, phrases: list[Rule] = PHRASES, signatures: list[Rule] = SIGNATURES) -> DataFrame:
    """``documents`` with n_words, phrases (every place of a fixed phrase) and detections (places found by the signatures).

    Both list label, first_word and last_word (word numbers from 0) and strength, from 0 to 1, by place.
    """
    documents = documents.drop("n_words", "phrases", "detections")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = [*phrases, *signatures]
        keywords = sorted({word for rule in rules for word in rule.keywords})
        wanted = np.array([_word_hash(word) for word in keywords])
        by_hash = np.argsort(wanted)
        for batch, texts in W.slices(batches):
            words = W.find_words(texts, IS_WORD)
            hashes = W.run_hashes(texts.data, words.starts, words.ends, fold=True)
            near = by_hash[np.minimum(np.searchsorted(wanted, hashes, sorter=by_hash), len(wanted) - 1)]
            hits = np.flatnonzero(wanted[near] == hashes)
            held: dict[int, set[str]] = {}
            for row, keyword in set(zip((np.searchsorted(words.first, hits, "right") - 1).tolist(), near[hits].tolist())):
                held.setdefault(row, set()).add(keywords[keyword])
            fixed, others = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
            for row, present in held.items():
                text = _as_words(texts, words, row)
                fixed[row] = sorted(_places(text, phrases, present), key=_place)
                others[row] = _resolved(_places(text, signatures, present))
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {
                "n_words": np.diff(words.first), "phrases": pa.array(fixed, pa.list_(DETECTION)), "detections": pa.array(others, pa.list_(DETECTION))
            })

    return documents.mapInArrow(scan, extended(documents, f"n_words long, phrases {FOUND}, detections {FOUND}"))


def _word_hash(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return W.run_hashes(data, np.array([0]), np.array([len(data)]), fold=True)[0]


def _as_words(texts: W.Texts, words: W.Words, row: int) -> str:
    """A text's words in lower case (A-Z), with one space between them."""
    start, stop = texts.bounds[row], texts.bounds[row + 1]
    data = texts.data[start:stop]
    inside = IS_WORD[data]
    data = np.where(inside, data, np.uint8(32))
    # Of several blanks in a row the last one stays.
    inside[:-1] |= inside[1:]
    return data[inside].tobytes().lower().decode().strip(" ")


def _places(text: str, rules: list[Rule], present: set[str]) -> list[dict]:
    """Every match of the rules whose keyword is present, in order of priority."""
    matches = [(rule, match) for rule in rules if not present.isdisjoint(rule.keywords) for match in rule.pattern.finditer(text)]
    spaces = [match.start() for match in re.finditer(" ", text)] if matches else []
    return [
        {"label": rule.label, "first_word": bisect(spaces, match.start()), "last_word": bisect(spaces, match.end() - 1), "strength": rule.strength}
        for rule, match in matches
    ]


def _place(detection: dict) -> tuple[int, int]:
    return detection["first_word"], detection["last_word"]


def _resolved(detections: list[dict]) -> list[dict]:
    """By place, the detections (given in order of priority) that lie inside no earlier one."""
    kept: list[dict] = []
    open_: list[tuple[int, int]] = []
    order = sorted(range(len(detections)), key=lambda i: (detections[i]["first_word"], -detections[i]["last_word"], i))
    for priority in order:
        first, last = _place(detections[priority])
        # Whatever holds this detection starts no later and has not ended.
        open_ = [(end, rank) for end, rank in open_ if end >= first]
        if not any(end >= last and rank < priority for end, rank in open_):
            kept.append(detections[priority])
        open_.append((last, priority))
    return kept
