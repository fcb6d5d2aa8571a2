"""Corpus queries against plain-Python versions, on the smaller tables and on one with NULLs and repeated rows.

All texts written here are made up for the tests.
"""

import hashlib
import re
import zlib
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_folder
from veloflux.llm import license_scan, periodic_runs, queries

SPACE = "\x20\x09-\x0D"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return re.findall(f"[^{SPACE}]+", text or "")


def kept_lines(documents):
    lines = {d["doc_id"]: (d["text"] or "").split("\n") for d in documents}
    keys = {i: [line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in found] for i, found in lines.items()}
    holders = {}
    for found in keys.values():
        for key in set(found) - {""}:
            holders[key] = holders.get(key, 0) + 1
    for i, found in lines.items():
        kept = [line for line, key in zip(found, keys[i]) if holders.get(key, 0) < 10]
        yield i, len(found), len(found) - len(kept), sha("\n".join(kept))


def personal(text):
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield m.start(), 0, m.end()
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            yield m.start(), 1, m.end()
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0:
            yield m.start(), 2, m.end()
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.start(), 3, m.end()


def secret(text):
    for m in re.finditer(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[1]) >= 6:
            yield m.start(), 0, m.end()
    yield from ((m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20)
    yield from ((m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24)


def span_rows(find, kinds):
    def rows(documents):
        for d in documents:
            found = sorted(find(d["text"] or ""))
            counts = [sum(kind == k for _, kind, _ in found) for k in range(len(kinds))]
            yield d["doc_id"], *counts, sha(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in found))

    return rows


def repetition(documents):
    for d in documents:
        text, words = d["text"] or "", words_of(d["text"])
        places = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(5)}
        lines = [line for line in text.split("\n") if words_of(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        yield d["doc_id"], len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def moved_middles(documents):
    for d in documents:
        text, digest = d["text"] or "", sha(f"1:{d['doc_id']}")
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        n = len(units)
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            yield d["doc_id"], n, "plain", None, None, sha(text), sha(text)
        elif h[3] % 100 < 20:
            yield d["doc_id"], n, "spm", len(p), len(m), sha(f"<S>{s}<P>{p}<M>{m}"), sha(text)
        else:
            yield d["doc_id"], n, "psm", len(p), len(m), sha(f"<P>{p}<S>{s}<M>{m}"), sha(text)


def license_phrases(documents):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for d in documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (d["text"] or "").translate(LOWER))
        found = [(i, phrases[p]) for p in phrases for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in found]
        yield d["doc_id"], len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({p for _, p in found}))


CASES = {
    "repeated_lines_dropped": kept_lines,
    "personal_data_spans": span_rows(personal, ["email", "ip", "card", "phone"]),
    "secret_spans": span_rows(secret, ["assign", "access", "hex"]),
    "quality_verdicts": repetition,
    "middles_moved": moved_middles,
    "document_licenses": license_phrases,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_equals_plain_python(spark, name, folder):
    expected = list(CASES[name](pq.read_table(f"{data_folder(folder)}/documents.parquet").to_pylist()))
    found = getattr(queries, name)(spark, data_folder(folder))
    if name == "quality_verdicts":
        found = found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    rows = [tuple(row)[: len(expected[0])] for row in found.collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(6, 4 * period):
                found.setdefault((start, stop + period - start), period)
            start = max(stop, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs_equal_a_search_by_period(spark):
    texts = [None, "", "a " * 9, "x " + "é é é é é é"]
    for i in range(600):
        draw = zlib.crc32(str(i).encode())
        letters = "abcdefgh"[: 1 + draw % 8]
        part = [letters[(draw >> k) % len(letters)] for k in range(1 + draw % 23)]
        unit = [letters[(draw >> k + 3) % len(letters)] for k in range(1 + draw // 7 % 6)]
        texts.append(" ".join(part + unit * (draw // 5 % 7) + part + part[: draw % 3]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in periodic_runs.periodic_runs(docs).collect():
        words = words_of(texts[row.doc_id])
        runs = runs_of(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in again)
        best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)
        assert (tuple(row.strongest) if row.strongest else None) == best


def test_licenses_inside_longer_names_are_no_finds(spark):
    texts = {
        "Covered by the GNU Lesser General Public License v2.1 or later.": ["lgpl-2.1"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "See https://creativecommons.org/licenses/by-sa/4.0/ and the MIT License": ["cc-by-sa", "mit"],
        "Mozilla Public License Version 2.0; GPLv3": ["gpl-3", "mpl-2"],
        "Wir fahren mit dem Zug. All are licensed drivers.": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: [d.label for d in row.detections] for row in license_scan.licenses(docs).collect()}
    assert [sorted(found[i]) for i in range(len(texts))] == list(texts.values())
