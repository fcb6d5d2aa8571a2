"""From landed documents to packed token files, in five stages.

Each stage takes (spark, docs, folder) and works on what the one before it kept;
``run`` writes every stage's result to the shared folder and reads it back, so a
lost executor never costs more than the stage at work. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloflux.llm import decontamination, mixing, ngram_join, quality_rules, token_files
from veloflux.llm.storage import TEXT_KEY, stored, text_key
from veloflux.session import scratch_path

ROW = "row_"


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules; those labelled as good are the trusted text."""
    trusted = quality_rules.trusted_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    ratios = quality_rules.likelihood_ratios(docs, trusted)
    return quality_rules.judge(docs, ratios).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each family of near copies (five-word shingles, similarity 0.8 or more): the first in the table."""
    # Rows are numbered, since ids may be missing or shared by different texts.
    numbered = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    families = ngram_join.near_duplicates(numbered.select(F.col(ROW).alias("doc_id"), "text"), shingle_words=5, percent=80)
    copies = stored(families.where("doc_id <> component_id").select(F.col("doc_id").alias(ROW)), "copies")
    return numbered.join(copies, ROW, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    # The text's key stands in for the id, which may be NULL or shared by different texts.
    texts = docs.select(F.struct(*text_key()).alias("doc_id"), "text")
    leaks = decontamination.contaminated(texts, spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = leaks.select("doc_id.*").distinct()
    return docs.select("*", *text_key()).join(found, TEXT_KEY, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replicate or thin the sources to tempered shares and shuffle all documents."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs)).select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files in random order, so that copies and sources stay spread, and return their index."""
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, path, tokenizer, order=F.rand(17))
    return token_files.read_tokens(spark, path)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
