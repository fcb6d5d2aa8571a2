"""Secrets in texts: fixed patterns, then a battery of randomness tests for everything else.

Assignments to password-like names, access key ids and long hexadecimal runs are found by
pattern. Keys in other encodings give themselves away by looking random. For each long token
the narrowest alphabet that holds it is taken as its encoding (decimal, hexadecimal, letters, base 32,
letters and digits, base 64; hyphens and underscores may group the symbols of one letter case), and three tests
compare it with what ordinary text gives in that encoding:

* chi-squared: ordinary text uses few symbols often, a key uses its alphabet evenly;
* runs: ordinary text rarely changes between lower case, upper case and digits (a number: between
  low and high digits), a key does all the time;
* serial correlation: counted or repeated sequences are even and varied too, but
  each symbol predicts the next, so a strong correlation rules a token out.

The first two give a p-value under "this is ordinary text". Among all tokens of the corpus of
similar length, the Benjamini-Hochberg rule then reports the largest set in which at most
``false_share`` are expected to be ordinary, so the bar rises with the number of tokens tested.

Defined results for odd input: a NULL or empty text has no spans; every row counts as a document
of its own; an empty table gives an empty table. Only doc_id and text are read.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloflux.llm import words as W
from veloflux.llm.storage import stored

KINDS = ["assign", "access", "hex"]
RANDOM = len(KINDS)
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_HINTS = [b"passw", b"secret", b"token", b"api"]
LONG = [(1, re.compile(r"AKIA[A-Z0-9]{16,}")), (2, re.compile(r"[0-9a-f]{24,}"))]
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
# Number of symbols, form, and what ordinary text does: chance that two of its symbols agree, and that neighbours differ in
# class. Ordinary numbers are dates, round amounts and padded counters; ordinary hexadecimal is words of the letters a to f.
ENCODINGS = [
    (10, re.compile(r"[0-9]+"), 0.28, 0.27),
    (16, re.compile(r"[0-9a-f]+|[0-9A-F]+"), 0.26, 0.08),
    (26, re.compile(r"[a-z]+|[A-Z]+"), 0.066, 0.08),
    (32, re.compile(r"[a-z2-7]+|[A-Z2-7]+"), 0.066, 0.08),
    (36, re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 0.066, 0.08),
    (62, re.compile(r"[0-9A-Za-z]+"), 0.066, 0.08),
    (64, re.compile(r".+"), 0.066, 0.08),
]
ONE_CASE = 36
SPANS = "array<struct<start:long,kind:int,stop:long>>"
SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("stop", pa.int64())])
TESTED = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("length_class", pa.int32()), ("evidence", pa.int32())])

EVIDENCE_STEPS = 4


def secrets(documents: DataFrame, false_share: float = 0.001) -> DataFrame:
    """doc_id, base (spans of the fixed patterns) and spans (those and the random tokens), as (start, kind, stop) in code points."""
    scanned = documents.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, base {SPANS}, "
        "tested array<struct<start:long,stop:long,length_class:int,evidence:int>>",
    )
    scanned = stored(scanned, "secrets")
    counts = scanned.select(F.inline("tested")).groupBy("length_class", "evidence").count()
    bars = F.create_map(*[F.lit(x) for pair in _bars(counts.collect(), false_share).items() for x in pair], F.lit(-1), F.lit(0))
    random = F.transform(
        F.filter("tested", lambda t: t.evidence >= F.coalesce(F.get(F.array(bars), 0)[t.length_class], F.lit(2**31 - 1))),
        lambda t: F.struct(t.start.alias("start"), F.lit(RANDOM).alias("kind"), t.stop.alias("stop")),
    )
    return scanned.select("doc_id", "base", F.sort_array(F.concat("base", random)).alias("spans"))


def _bars(counts: list, false_share: float) -> dict[int, int]:
    """Least evidence to report in each length class; evidence e stands for p <= 10 ** (-e / EVIDENCE_STEPS)."""
    bars = {}
    for length_class in {row.length_class for row in counts}:
        rows = sorted((r for r in counts if r.length_class == length_class), key=lambda r: -r.evidence)
        total, above = sum(r["count"] for r in rows), 0
        for row in rows:
            above += row["count"]
            if 10 ** (-row.evidence / EVIDENCE_STEPS) <= false_share * above / total:
                bars[length_class] = row.evidence
    return bars


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in W.slices(batches):
        data, bounds = texts
        words = W.find_words(texts)
        long = np.flatnonzero(words.ends - words.starts >= 20)
        owner = np.searchsorted(words.first, long, "right") - 1
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        base: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        tested: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for row in range(batch.num_rows):
            raw = data[bounds[row] : bounds[row + 1]].tobytes()
            lower = raw.lower()
            if any(hint in lower for hint in ASSIGN_HINTS):
                for m in ASSIGN.finditer(raw.decode()):
                    if len(m[2]) >= 6:
                        base[row].append({"start": m.start(), "kind": 0, "stop": m.end()})
        assigned = [[(span["start"], span["stop"]) for span in spans] for spans in base]
        for row, start, end in zip(owner.tolist(), words.starts[long].tolist(), words.ends[long].tolist()):
            word = data[start:end].tobytes().decode()
            at = int(points[start] - points[bounds[row]])
            found = [assigned[row]]
            for kind, pattern in LONG:
                found.append([(at + m.start(), at + m.end()) for m in pattern.finditer(word)])
                base[row] += [{"start": start, "kind": kind, "stop": stop} for start, stop in found[-1]]
            for m in TOKEN.finditer(word):
                span = at + m.start(), at + m.end()
                if not any(_meets(spans, *span) for spans in found):
                    tested[row].append({"start": span[0], "stop": span[1], "length_class": len(m[0]).bit_length(), "evidence": evidence(m[0])})
        for spans in base:
            spans.sort(key=lambda s: (s["start"], s["kind"]))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "base": pa.array(base, pa.list_(SPAN)), "tested": pa.array(tested, pa.list_(TESTED))
        })


def _meets(spans: list[tuple[int, int]], start: int, stop: int) -> bool:
    """Whether one of the ``spans``, which are in order and apart, overlaps the range."""
    before = bisect_left(spans, (stop,))
    return before > 0 and spans[before - 1][1] > start


def _at_least(count: int, trials: int, chance: float) -> float:
    """The probability of ``count`` or more successes; taken as 1 up to the expected number."""
    if count <= trials * chance:
        return 1.0
    ways = math.lgamma(trials + 1) - math.lgamma(count + 1) - math.lgamma(trials - count + 1)
    term = math.exp(ways + count * math.log(chance) + (trials - count) * math.log(1 - chance))
    total = term
    while count < trials and term > total * 1e-12:
        term *= (trials - count) / (count + 1) * chance / (1 - chance)
        count += 1
        total += term
    return total


def evidence(token: str) -> int:
    """How strongly a token speaks against ordinary text: -EVIDENCE_STEPS * log10(p), rounded down."""
    symbols = token.replace("-", "").replace("_", "")
    alphabet, _, coincidence, change = next(e for e in ENCODINGS if e[1].fullmatch(symbols if e[0] <= ONE_CASE else token))
    token = symbols if alphabet <= ONE_CASE else token
    size = len(token)
    codes = np.frombuffer(token.encode(), np.uint8).astype(float)
    counts = np.unique(codes, return_counts=True)[1]
    spread = codes.std()
    if spread == 0 or abs(np.mean((codes[1:] - codes.mean()) * (codes[:-1] - codes.mean())) / spread**2) * math.sqrt(size) > 3.3:
        return 0
    chi = alphabet / size * float((counts**2).sum()) - size
    text_mean = alphabet - 1 + (size - 1) * (alphabet * coincidence - 1)
    if chi > alphabet - 1 + 4 * math.sqrt(2 * (alphabet - 1)):
        return 0
    even = 0.5 * math.erfc((text_mean - chi) / math.sqrt(2 * (2 * (alphabet - 1) + 4 * max(text_mean - alphabet + 1, 0))) / math.sqrt(2))
    kinds = np.digitize(codes, [53] if alphabet == 10 else [58, 91])
    changes = int((kinds[1:] != kinds[:-1]).sum())
    runs = _at_least(changes, size - 1, change)
    both = max(even * min(runs, 1.0), 1e-300)
    return int(-EVIDENCE_STEPS * math.log10(both * (1 - math.log(both))))
