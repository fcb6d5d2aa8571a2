"""Removing lines that recur across documents, with levelled sorted runs of line hashes.

A line's key is the line without white space at its ends and with A-Z
lower-cased. ``LineRuns`` keeps how many documents hold each key as sorted,
bucketed runs: every batch of documents is counted, loses the keys that the runs
already know to be repeated (a merge anti-join on equal buckets), and adds the
rest as a run of its own. Once a level holds ``fanout`` runs they are merged
into one run of the next level, so a corpus that grows batch by batch is never
recounted and each key is rewritten a logarithmic number of times.

Defined results for odd input: a NULL or empty text is one empty line, which is
never dropped; a document whose lines all go keeps an empty text; an empty table
gives an empty table; repeated rows are documents of their own. Columns of the
input whose names clash with those added here are replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloflux.llm import words as W
from veloflux.llm.storage import TEXT_KEY, extended, text_key
from veloflux.session import scratch_path

KEY = ["line_1", "line_2"]


class LineRuns:
    """Document counts of line keys, in levels of runs sorted and bucketed by key."""

    def __init__(self, spark: SparkSession, min_documents: int = 10, fanout: int = 3, buckets: int | None = None):
        self.spark, self.min_documents, self.fanout = spark, min_documents, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def add(self, documents: DataFrame, text: str = "text") -> None:
        """Count a batch's lines and keep them as a new run."""
        counts = documents.select(F.col(text).alias("text")).mapInArrow(_line_counts, "line_1 long, line_2 long, documents long")
        counts = counts.groupBy(*KEY).agg(F.sum("documents").alias("documents"))
        for run in self._runs():
            known = self.spark.table(run).where(F.col("documents") >= self.min_documents)
            counts = counts.join(known, KEY, "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._summed(merged), level + 1)
            for run in merged:
                self.spark.sql(f"DROP TABLE {run}")
            level += 1

    def repeated(self) -> DataFrame:
        """Keys of the lines found in at least ``min_documents`` documents."""
        return self._summed(self._runs()).where(F.col("documents") >= self.min_documents).select(*KEY)

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _summed(self, runs: list[str]) -> DataFrame:
        together = self.spark.table(runs[0])
        for run in runs[1:]:
            together = together.unionAll(self.spark.table(run))
        return together.groupBy(*KEY).agg(F.sum("documents").alias("documents"))

    def _write(self, counts: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            counts.repartition(self.buckets, *KEY)
            .write.bucketBy(self.buckets, *KEY)
            .sortBy(*KEY)
            .option("path", scratch_path(self.spark, name))
            .saveAsTable(name)
        )
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)


def drop_repeated_lines(batches: Iterable[DataFrame], documents: DataFrame, runs: LineRuns, text: str = "text") -> DataFrame:
    """``documents`` without the lines that recur over all ``batches``.

    Adds n_lines (before dropping) and n_dropped, and puts the kept lines,
    joined by newlines, in place of the text.
    """
    for batch in batches:
        runs.add(batch, text)
    keyed = documents.drop(*TEXT_KEY, "n_lines", "n_dropped", "dropped_lines").select("*", *text_key(text))
    lines = keyed.select(*TEXT_KEY, F.col(text).alias("text")).mapInArrow(
        _numbered_lines, "text_key_1 long, text_key_2 long, line int, line_1 long, line_2 long"
    )
    dropped = lines.join(runs.repeated(), KEY, "left_semi").groupBy(*TEXT_KEY).agg(F.collect_set("line").alias("dropped_lines"))
    joined = keyed.join(dropped, TEXT_KEY, "left").drop(*TEXT_KEY)
    schema = extended(documents.drop("n_lines", "n_dropped"), "n_lines long, n_dropped long")

    def keep(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            kept, counts, gone = [], [], []
            for value, drop in zip(batch.column(text).to_pylist(), batch.column("dropped_lines").to_pylist()):
                parts = (value or "").split("\n")
                counts.append(len(parts))
                gone.append(len(drop or ()))
                for line in drop or ():
                    parts[line] = None
                kept.append("\n".join(part for part in parts if part is not None) if drop else value or "")
            columns = {name: batch.column(name) for name in batch.schema.names if name != "dropped_lines"}
            columns |= {text: pa.array(kept, pa.string()), "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(gone, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return joined.mapInArrow(keep, schema)


def _lines(texts: W.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, line number and the two key hashes of every line that is not blank."""
    data, bounds = texts
    words = W.find_words(texts)
    breaks = np.flatnonzero(data == 10)
    owner = W.owners(words.first)
    line = np.searchsorted(breaks, words.starts)
    opens = np.ones(len(owner), bool)
    opens[1:] = (owner[1:] != owner[:-1]) | (line[1:] != line[:-1])
    begin = np.flatnonzero(opens)
    last = np.append(begin[1:], len(owner)) - 1 if len(begin) else begin
    owner, line = owner[begin], line[begin] - np.searchsorted(breaks, bounds[:-1])[owner[begin]]
    starts, ends = words.starts[begin], words.ends[last]
    return owner, line, W.run_hashes(data, starts, ends, True), W.run_hashes(data, starts, ends, True, wide=True)


def _line_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in W.slices(batches):
        owner, _, one, two = _lines(texts)
        order = np.lexsort((owner, two, one))
        owner, one, two = owner[order], one[order], two[order]
        key = np.ones(len(one), bool)
        key[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        new = key.copy()
        new[1:] |= owner[1:] != owner[:-1]
        begin = np.flatnonzero(key)
        documents = np.add.reduceat(new.astype(np.int64), begin) if len(begin) else begin
        yield pa.RecordBatch.from_pydict({"line_1": one[begin].view(np.int64), "line_2": two[begin].view(np.int64), "documents": documents})


def _numbered_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in W.slices(batches):
        owner, line, one, two = _lines(texts)
        keys = {name: batch.column(name).take(pa.array(owner)) for name in TEXT_KEY}
        yield pa.RecordBatch.from_pydict(keys | {"line": line.astype(np.int32), "line_1": one.view(np.int64), "line_2": two.view(np.int64)})
