"""Personal data in texts: fixed patterns, then contexts learnt from what they find.

Emails, IP addresses, card and phone numbers are found by pattern and checked
(address parts, Luhn sum, number of digits). They seed a bootstrap: the words in front
of a find are lexical patterns, and each pattern's score for a kind is the weight of
its instances of that kind over all its instances. Instances that no fixed pattern
covers take the best score among their patterns, which in turn counts towards
the patterns' scores in the next round. Identifiers behind patterns with a high final
score are reported as that kind ("call me on 555 01 02 03", a card number with a typing error).

Everything runs as DataFrame expressions. Texts are read once and never shuffled:
only the finds and the few words around them leave the scan. Positions come from
the lengths of the pieces between matches, summed in a window over each text.

Defined results for odd input: a NULL or empty text has no spans; equal texts have
equal spans, so repeated rows or NULL ids are no special case; an empty table gives an
empty table. Only doc_id and text are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veloflux.llm.storage import TEXT_KEY, stored, text_key

KINDS = ["email", "ip", "card", "phone"]
CANDIDATE = len(KINDS)

# Possessive forms of the patterns, so that no input makes the search quadratic or deep. A match
# may start at the end of the one before (\G) or where the run of its first characters starts.
PATTERNS = [
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[\x20-]?[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    # Groups of digits with single spaces, dots or brackets between them, or one unbroken token.
    r"(?<![A-Za-z0-9-])(?:\(?[0-9]{1,5}+(?:(?:\)[\x20.]?|[\x20.]\(?)[0-9]{2,8}+(?![0-9A-Za-z])){1,7}+"
    r"(?:-[0-9]{2,8}+(?![0-9A-Za-z]))*+(?!-[0-9A-Za-z])|[A-Za-z-]{0,8}[0-9][0-9A-Za-z-]{5,}+)",
]
NEEDS = ["@", ".", None, "+", None]
CONTEXT_CHARACTERS = 48


def personal_data(
    documents: DataFrame, rounds: int = 3, min_support: int = 5, min_score: float = 0.8
) -> DataFrame:
    """doc_id, base (spans of the fixed patterns) and spans (those and the discovered ones).

    Both are arrays of (start, kind, stop), in code points, sorted, with kind an index
    into KINDS. A pattern needs ``min_support`` different instances and ``min_score``.
    """
    documents = documents.select("doc_id", "text")
    finds = stored(_finds(documents), "personal-data")
    base = finds.where((F.col("kind") < CANDIDATE) & F.col("valid"))
    found = base.select(*TEXT_KEY, "start", "kind", "stop", F.lit(True).alias("is_base")).unionAll(
        _discovered(finds, base, rounds, min_support, min_score).select(*TEXT_KEY, "start", "kind", "stop", F.lit(False))
    )
    span = F.struct("start", "kind", "stop")
    lists = found.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.collect_list(F.when(F.col("is_base"), span))).alias("base"), F.sort_array(F.collect_list(span)).alias("spans")
    )
    none = F.array().cast("array<struct<start:long,kind:int,stop:long>>")
    return (
        documents.select("doc_id", *text_key())
        .join(lists, TEXT_KEY, "left")
        .select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))
    )


def _finds(documents: DataFrame) -> DataFrame:
    """Every match of every pattern: text key, kind, start, stop, value, the text before it, and whether it passes its check."""
    text = F.col("text")
    digits = text.rlike("[0-9]")
    matches = []
    for kind, (pattern, needed) in enumerate(zip(PATTERNS, NEEDS)):
        possible = text.contains(needed) if needed else digits
        matches.append(F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias(f"m{kind}"))
    scanned = documents.select(*text_key(), "text", *matches).where(
        " or ".join(f"size(m{kind}) > 0" for kind in range(len(PATTERNS)))
    )
    each = [
        F.when(
            F.size(f"m{kind}") > 0,
            F.arrays_zip(
                F.transform(
                    F.split("text", pattern, -1),
                    lambda piece: F.struct(F.length(piece).alias("gap"), F.right(piece, F.lit(CONTEXT_CHARACTERS)).alias("before")),
                ).alias("piece"),
                F.col(f"m{kind}").alias("value"),
            ),
        )
        for kind, pattern in enumerate(PATTERNS)
    ]
    rows = (
        scanned.select(*TEXT_KEY, F.posexplode(F.array(*each)).alias("kind", "list"))
        .select(*TEXT_KEY, "kind", F.posexplode("list").alias("place", "find"))
        .where("find.value is not null")
        .groupBy(*TEXT_KEY, "kind", "place")
        .agg(F.first("find").alias("find"))
    )
    so_far = Window.partitionBy(*TEXT_KEY, "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    value = F.col("find.value")
    stop = F.sum(F.col("find.piece.gap") + F.length(value)).over(so_far)
    return rows.select(
        *TEXT_KEY, "kind", (stop - F.length(value)).alias("start"), stop.alias("stop"), value.alias("value"),
        F.col("find.piece.before").alias("before"), _valid(F.col("kind"), value).alias("valid"),
    )


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, place: F.when(place % 2 == 0, digit.cast("int")).otherwise(digit.cast("int") * 2 - F.when(digit > "4", 9).otherwise(0)),
    )
    luhn = F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit) % 10 == 0
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(kind == 0, True)
        .when(kind == 1, value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == 2, F.when(count.between(12, 19), luhn).otherwise(False))
        .when(kind == 3, count.between(9, 15))
        .otherwise(count >= 6)
    )


def _discovered(finds: DataFrame, base: DataFrame, rounds: int, min_support: int, min_score: float) -> DataFrame:
    """Candidates outside all base spans that stand behind high-scoring patterns, with the kind of the best one."""
    taken = base.select(*[F.col(k).alias(f"b_{k}") for k in TEXT_KEY], F.col("start").alias("b_start"), F.col("stop").alias("b_stop"))
    same = [F.col(k) == F.col(f"b_{k}") for k in TEXT_KEY]
    apart = finds.where((F.col("kind") == CANDIDATE) & F.col("valid")).join(
        taken, [*same, F.col("start") < F.col("b_stop"), F.col("stop") > F.col("b_start")], "left_anti"
    )
    before = F.lower("before")
    patterns = F.array_distinct(
        F.array(F.regexp_extract(before, r"(\S{1,24})\s*$", 1), F.regexp_extract(before, r"(\S{1,24}\s+\S{1,24})\s*$", 1))
    )
    behind = stored(
        base.unionAll(apart).select(*TEXT_KEY, "start", "stop", "kind", "value", F.explode(patterns).alias("pattern")).where("pattern <> ''"),
        "personal-data-contexts",
    )
    edges = behind.select("pattern", "value", "kind").distinct()
    size = edges.groupBy("pattern").agg(F.count("*").alias("instances")).where(F.col("instances") >= min_support)
    seeds = edges.where(F.col("kind") < CANDIDATE).select("pattern", "value", "kind", F.lit(1.0).alias("weight"))
    unknown = edges.where(F.col("kind") == CANDIDATE).select("pattern", "value")
    weighted = seeds
    for _ in range(rounds):
        scores = (
            weighted.groupBy("pattern", "kind").agg(F.sum("weight").alias("weight")).join(size, "pattern")
            .select("pattern", "kind", (F.col("weight") / F.col("instances")).alias("score"))
        ).checkpoint()
        believed = unknown.join(scores, "pattern").groupBy("value", "kind").agg(F.max("score").alias("weight"))
        weighted = seeds.unionAll(unknown.join(believed, "value").select("pattern", "value", "kind", "weight"))
    trusted = scores.where(F.col("score") >= min_score)
    best = F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind")
    hits = behind.where(F.col("kind") == CANDIDATE).drop("kind").join(trusted, "pattern")
    return hits.groupBy(*TEXT_KEY, "start", "stop").agg(best)
