"""Ready-made corpus jobs over a folder of landed tables; each takes (spark, folder)."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veloflux.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    ngram_join,
    periodic_runs,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    token_files,
)
from veloflux.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_lines_dropped(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Documents without the lines found in ten or more of them; the table's files are taken in a few batches."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    # Spark lists files as URLs but reads paths.
    files = sorted(map(unquote, documents.inputFiles()))
    size = -(-len(files) // batches)
    parts = [spark.read.schema(documents.schema).parquet(*files[i : i + size]) for i in range(0, len(files), size)]
    kept = line_dedup.drop_repeated_lines(parts, documents, line_dedup.LineRuns(spark, min_documents=10))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its family of near copies (four-word shingles, similarity 0.85 or more)."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=85)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and spans of the fixed patterns, and all spans with the discovered ones."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *_span_columns(personal_data.KINDS))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with some of its words replaced."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its sources replicated or thinned to tempered shares, in random order."""
    documents = _table(spark, folder, "documents")
    return mixing.mix_sources(documents, mixing.tempered_weights(documents))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's packed token files."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_tokens(spark, path)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts and spans of the fixed patterns, and all spans with the random-looking tokens."""
    found = secret_scan.secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", *_span_columns(secret_scan.KINDS, ("random",)))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition counts and whether it is kept; documents labelled as good are the trusted text."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    trusted = quality_rules.trusted_documents(documents, _table(spark, folder, "labels"))
    return quality_rules.judge(documents, quality_rules.likelihood_ratios(documents, trusted)).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents, by a checksum of their id, is held out from training."""
    documents = _table(spark, folder, "documents")
    held_out = _id_remainder(3) == 1
    pieces = language_id.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = language_id.train(documents.where(~held_out), pieces)
    return language_id.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a quarter of the documents, by a checksum of their id, is held out from training."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _id_remainder(4) == 2
    model = quality_classifier.fit(documents, labels.where(~held_out))
    return quality_classifier.predict(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def collapsed_repeats(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the strongest one, and digests of all runs and of the words left."""
    found = periodic_runs.periodic_runs(documents.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    top = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), top.start.alias("start"), top.length.alias("length"), top.period.alias("period"),
        F.floor(1000 * top.length / top.period).alias("exponent_milli"),
        _digest(F.concat_ws("", lines)).alias("runs_sha256"), _digest("collapsed").alias("collapsed_sha256"),
    )


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, with digests of the new text and of the text rebuilt from it."""
    found = fill_in_middle.fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    restored = _digest(fill_in_middle.original_text()).alias("restored_sha256")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", _digest("output").alias("output_sha256"), restored)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licences: places and labels of the fixed phrases, all labels, and how strong the best evidence is."""
    found = license_scan.licenses(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    places, every = F.col("phrases.first_word"), F.concat("phrases", "detections")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"), listed(F.transform(every, lambda d: d.label)).alias("labels"),
        F.coalesce(F.array_max(F.transform(every, lambda d: d.strength)), F.lit(0.0)).alias("score"),
    )


def _digest(text: Column | str) -> Column:
    """SHA-256 of a text in UTF-8, as lower-case hexadecimal digits."""
    return F.sha2((F.col(text) if isinstance(text, str) else text).cast("binary"), 256)


def _id_remainder(by: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % by


def _span_columns(kinds: list[str], more: tuple[str, ...] = ()) -> list[Column]:
    """Counts of each kind in ``base``, and digests of ``base`` and ``spans`` as kind:start:stop lists."""
    names = F.array(*map(F.lit, [*kinds, *more]))

    def listed(spans: str) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.stop))
        return F.concat_ws(",", parts)

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(kinds)]
    return [*counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans")]
