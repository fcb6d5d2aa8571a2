"""Finding benchmark passages in a corpus with spaced-seed hashing.

A mask looks at some words of a window and ignores the others, so a copy with
a word replaced still agrees under a mask that ignores its position. Every window of the
benchmark items and of the documents is hashed under a few fixed masks. A bit
table of fixed size, filled from the words that all masks look at, drops nearly all
document windows inside the scan; the rest join the benchmark's hashes. Around every hit
the two texts are then compared word by word, and a document counts as
contaminated by an item if at least ``min_share`` of the item's words stand there in place, or if
it holds a long passage of it: ``min_words`` equal words that make up ``min_share`` of the words they span.

Everything runs as DataFrame expressions. Words are split at ASCII white space and lower-cased.

Defined results for odd input: NULL or short texts (fewer words than a mask) match
nothing; equal texts have equal matches, so repeated rows and NULL ids are no special
case; an empty table on either side gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloflux.llm.bit_table import maybe_wanted, narrow_join
from veloflux.llm.storage import TEXT_KEY, stored, text_key

MASKS = ["110110111", "111011011", "101111101"]
SPAN = len(MASKS[0])
MASKED = [[i for i in range(SPAN) if mask[i] == "1"] for mask in MASKS]
# The places that every mask looks at.
CORE = [i for i in range(SPAN) if all(mask[i] == "1" for mask in MASKS)]
SPACE = "[\\x20\\x09-\\x0D]+"


def contaminated(documents: DataFrame, benchmark: DataFrame, min_share: float = 0.7, min_words: int = 13) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, first_word (of the match), share."""
    # The text tells items apart that have no id or share one.
    items = benchmark.select(F.struct("item_id", *text_key()).alias("item_id"), F.col("text").alias("item_text")).where("item_text is not null")
    masked = F.posexplode(F.array(*[_hash(places) for places in MASKED])).alias("mask", "hash")
    seeds = _windows(items.select("item_id", _words("item_text").alias("words")), ["item_id"])
    seeds = stored(seeds.select("item_id", F.col("place").alias("item_place"), _hash(CORE).alias("core"), masked), "benchmark-seeds")
    windows = _windows(documents.select(*text_key(), _words("text").alias("words")), TEXT_KEY)
    hits = (
        maybe_wanted(windows, _hash(CORE), seeds.select(F.col("core").alias("hash")))
        .select(*TEXT_KEY, "place", masked)
        .join(seeds, ["mask", "hash"])
        .select(*TEXT_KEY, "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )
    hits = stored(hits, "benchmark-hits")
    found = _compared(hits, items, documents, min_words)
    found = found.where((F.col("share") >= min_share) | (F.col("shortest") * min_share <= min_words)).drop("shortest")
    found = found.withColumn("item_id", F.col("item_id.item_id"))
    return documents.select("doc_id", *text_key()).join(found, TEXT_KEY).drop(*TEXT_KEY)


def _compared(hits: DataFrame, items: DataFrame, documents: DataFrame, min_words: int) -> DataFrame:
    """Text key, item_id, first_word and the share of the item's words that the text has in place, over all of its hits.

    ``shortest`` is the least number of successive words with ``min_words`` equal ones, NULL if there are fewer.
    """
    texts = narrow_join(documents.select(*text_key(), "text"), hits.select(*TEXT_KEY).distinct(), TEXT_KEY)
    around = hits.join(items, "item_id").join(texts.dropDuplicates(TEXT_KEY), TEXT_KEY)
    around = around.select(
        *TEXT_KEY, "item_id", "shift", _words("item_text").alias("wanted"), _words("text").alias("words")
    )
    size = F.size("wanted")
    here = F.slice("words", F.greatest(F.col("shift"), F.lit(0)) + 1, size)
    around = around.select(*TEXT_KEY, "item_id", "shift", "wanted", size.alias("size"), here.alias("here"))
    equal = F.filter(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda i: F.get("wanted", i) == F.get("here", i + F.least(F.col("shift"), F.lit(0))),
    )
    ends = F.slice("equal", min_words, F.size("equal"))
    span = F.array_min(F.zip_with(ends, "equal", lambda last, first: last - first + 1))
    return (
        around.select(*TEXT_KEY, "item_id", "shift", "size", equal.alias("equal"))
        .select(*TEXT_KEY, "item_id", "shift", "size", F.explode("equal").alias("word"), span.alias("span"))
        .groupBy(*TEXT_KEY, "item_id", "size", "word")
        .agg(F.min("shift").alias("shift"), F.min("span").alias("span"))
        .groupBy(*TEXT_KEY, "item_id", "size")
        .agg(F.greatest(F.min("shift"), F.lit(0)).alias("first_word"), F.count("*").alias("equal"), F.min("span").alias("shortest"))
        .select(*TEXT_KEY, "item_id", "first_word", (F.col("equal") / F.col("size")).alias("share"), "shortest")
    )


def _words(text: str) -> Column:
    return F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\x0c\r")), SPACE)


def _windows(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run of SPAN words: the keys, its place, and the words' hashes in ``window``."""
    hashed = texts.where(F.size("words") >= SPAN).select(*keys, F.transform("words", lambda word: F.xxhash64(word)).alias("h"))
    count = F.size("h") - (SPAN - 1)
    window = F.arrays_zip(*[F.slice("h", i + 1, count).alias(f"w{i}") for i in range(SPAN)])
    return hashed.select(*keys, F.posexplode(window).alias("place", "window"))


def _hash(places: list[int]) -> Column:
    return F.xxhash64(*[F.col(f"window.w{i}") for i in places])
