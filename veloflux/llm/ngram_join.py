"""Near duplicates by exact Jaccard similarity of word shingles: a grouped prefix join.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent`` / 100. If shingles are put into one global order, linked sets
must share a shingle among the first few of each (the prefix), so only those
are indexed. The steps:

1. Count shingles in a fixed number of buckets over all documents. The order
   puts shingles of rare buckets first, which keeps common passages out of
   prefixes. The order affects speed only, never results.
2. Equal sets collapse to one node, and nodes with the same size and prefix to
   one group; the groups' prefixes form the index.
3. In each list of the index, groups link to the most central group of similar size,
   expanded to members and verified. This joins large families of near copies with one
   comparison per member.
4. Groups that still are in different components, but share a list, are
   compared as pairs, unless the place of the shared shingle rules them out. A parity signature bounds the sets' difference from
   below, so hopeless pairs never reach the exact check.

The result is exact: no pair of different components that could link is skipped.

Defined results for odd input: a NULL text or one without words has an empty set
and links with nothing; fewer words than a shingle count as one shingle; equal
rows share a component; a document with a NULL id gets the component of its text's
family, or NULL if no member has an id. Only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloflux.llm import words as W
from veloflux.llm.bit_table import narrow_join
from veloflux.llm.components import components
from veloflux.llm.storage import briefly_stored, stored

ORDER_BUCKETS = 1 << 18
SET = ["n_shingles", "set_1", "set_2"]
SIGNATURE_BITS = 1024
BITS = [f"bits_{i}" for i in range(SIGNATURE_BITS // 64)]


def near_duplicates(documents: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rarity = _bucket_counts(documents, shingle_words)
    sets = stored(
        documents.mapInArrow(
            _signatures(shingle_words, percent, rarity),
            "doc_id long, n_shingles long, set_1 long, set_2 long, prefix_key long, "
            + ", ".join(f"{b} long" for b in BITS)
            + ", prefix array<long>",
        ),
        "shingle-sets",
    )
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    nodes = filled.groupBy(*SET, "prefix_key", *BITS).agg(F.min("doc_id").alias("id"))
    groups = nodes.groupBy("n_shingles", "prefix_key").agg(F.min("id").alias("group"))
    nodes = stored(nodes.join(groups, ["n_shingles", "prefix_key"]).drop("prefix_key"), "shingle-nodes")

    heads = nodes.where("id = group").select("group")
    index = filled.join(heads, filled.doc_id == heads.group, "left_semi").select(
        F.posexplode("prefix").alias("place", "shingle"), F.col("doc_id").alias("group"), "n_shingles"
    )
    index = index.withColumn("rest", F.col("n_shingles") - F.col("place")).drop("place")
    common = stored(index.groupBy("shingle").count().where("count > 1").select("shingle"), "common-shingles")
    index = stored(narrow_join(index, common, ["shingle"]), "shingle-index")

    band = F.floor(F.log(F.col("n_shingles")) / -F.log(F.lit(percent / 100))).alias("band")
    banded = index.select("shingle", "group", band)
    # A copy's own changes take places in its prefix, so the group that shares most of its prefix lies nearest to all others.
    shared = index.groupBy("group").agg(F.count("*").alias("shared"))
    central = F.max_by("group", F.struct("shared", -F.col("group")))
    hubs = banded.join(shared, "group").groupBy("shingle", "band").agg(central.alias("hub"))
    to_hubs = banded.join(hubs, ["shingle", "band"]).select("group", "hub").distinct()
    stars = to_hubs.join(nodes.select("group", "id"), "group").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    stars = stars.unionAll(nodes.select(F.col("id").alias("a"), F.col("group").alias("b"))).where("a <> b").distinct()
    links = _verified(stars, nodes, documents, shingle_words, percent)
    first = components(links)

    labelled = nodes.join(first, nodes.id == first.node, "left").select(
        nodes["*"], F.coalesce("component", "id").alias("component")
    )
    labelled = stored(labelled, "shingle-components")
    rest = _open_pairs(labelled, index, percent)
    more = _verified(rest, nodes, documents, shingle_words, percent)
    final = components(links.unionAll(more))

    found = nodes.join(final, nodes.id == final.node, "left").select(*SET, F.coalesce("component", "id").alias("component_id"))
    return sets.join(found, SET, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _similar_size(one: Column, two: Column, percent: int) -> Column:
    return (F.least(one, two) * 100) >= (F.greatest(one, two) * percent)


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only if sizes or signatures prove that two nodes are too different."""
    size = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum((F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in BITS), F.lit(0))
    return _similar_size(*size, percent) & (differing * (100 + percent) <= (size[0] + size[1]) * (100 - percent))


def _open_pairs(nodes: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different components whose groups share a prefix shingle and may link.

    Sets that link have a first common shingle, and from it on (``rest``) each must hold all that they
    share. Entries too near their set's end for any partner in the list go before the list is joined.
    """
    spread = nodes.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    lists = index.join(spread, "group")
    # The component with most groups in a list is its main one, so a large family never counts as outside.
    parts = lists.groupBy("shingle", "low").agg(F.count("*").alias("n"), F.max("high").alias("top"), F.min("n_shingles").alias("smallest"))
    mixed = parts.groupBy("shingle").agg(
        F.max_by("low", F.struct("n", "low")).alias("main"), F.min("low").alias("least"), F.max("top").alias("top"), F.min("smallest").alias("smallest")
    ).where("least < top")
    partner = F.greatest(F.col("smallest") * 100, F.col("n_shingles") * percent)
    lists = lists.join(mixed.drop("least", "top"), "shingle").where(
        F.col("rest") * (100 + percent) * 100 >= (F.col("n_shingles") * 100 + partner) * percent
    )
    outside = lists.where("low <> main or high <> main").alias("x")
    apart = ~((F.col("x.low") == F.col("x.high")) & (F.col("y.low") == F.col("y.high")) & (F.col("x.low") == F.col("y.low")))
    pairs = outside.join(
        lists.alias("y"),
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.group") != F.col("y.group"))
        & apart
        & _similar_size(F.col("x.n_shingles"), F.col("y.n_shingles"), percent)
        & (F.least("x.rest", "y.rest") * (100 + percent) >= (F.col("x.n_shingles") + F.col("y.n_shingles")) * percent),
    ).select(F.least("x.group", "y.group").alias("one"), F.greatest("x.group", "y.group").alias("two"))
    within = spread.where("low < high").select(F.col("group").alias("one"), F.col("group").alias("two"))
    pairs = pairs.distinct().unionAll(within)
    members = pairs.join(nodes.alias("a"), F.col("one") == F.col("a.group")).join(
        nodes.alias("b"),
        (F.col("two") == F.col("b.group")) & (F.col("a.component") != F.col("b.component")) & _may_link("a", "b", percent),
    )
    return members.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _verified(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets really are similar enough."""
    pairs = pairs.join(nodes.alias("x"), F.col("a") == F.col("x.id")).join(
        nodes.alias("y"), (F.col("b") == F.col("y.id")) & _may_link("x", "y", percent)
    )
    with briefly_stored(pairs.select("a", "b"), "shingle-pairs") as pairs:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        with briefly_stored(wanted, "shingle-wanted") as wanted:
            texts = narrow_join(documents, wanted, ["doc_id"]).groupBy("doc_id").agg(F.min("text").alias("text"))
            with briefly_stored(texts, "shingle-texts") as texts:
                both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a").join(
                    texts.select(F.col("doc_id").alias("b"), F.col("text").alias("two")), "b"
                )
                return stored(both.select("a", "b", "one", "two").mapInArrow(_linked(shingle_words, percent), "a long, b long"), "shingle-links")


def _bucket_counts(documents: DataFrame, shingle_words: int) -> np.ndarray:
    """How many shingles of all documents fall into each of ORDER_BUCKETS buckets: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ORDER_BUCKETS, np.int64)
        for _, texts in W.slices(batches):
            _, found = W.shingle_sets(texts, shingle_words)
            total += np.bincount((found % np.uint64(ORDER_BUCKETS)).astype(np.int64), minlength=ORDER_BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "n": total[used]})

    rows = documents.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(ORDER_BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _signatures(shingle_words: int, percent: int, rarity: np.ndarray):
    """Per document: set size, two set hashes, parity signature, and the prefix, rarest shingles first."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in W.slices(batches):
            owner, found = W.shingle_sets(texts, shingle_words)
            rows = batch.num_rows
            first = np.searchsorted(owner, np.arange(rows + 1))
            sizes = np.diff(first)
            sums = np.zeros((3, len(found) + 1), np.uint64)
            np.cumsum(found, out=sums[0, 1:])
            np.cumsum(W.mix(found ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
            parity = np.bincount(owner * SIGNATURE_BITS + (found % np.uint64(1 << 32) >> np.uint64(22)).astype(np.int64), minlength=rows * SIGNATURE_BITS) & 1
            bits = np.packbits(parity.astype(np.uint8).reshape(rows, SIGNATURE_BITS), axis=1).view(np.int64)
            order = np.lexsort((found, rarity[(found % np.uint64(ORDER_BUCKETS)).astype(np.int64)], owner))
            lengths = np.where(sizes > 0, sizes + (-sizes * percent) // 100 + 1, 0)
            prefix = found[order[np.arange(len(found)) - first[owner] < lengths[owner]]]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            np.cumsum(W.mix(prefix ^ np.uint64(0x14057B7EF767814F)), out=sums[2, 1 : len(prefix) + 1])
            columns = {"doc_id": batch.column("doc_id"), "n_shingles": sizes}
            for name, total, edge in (("set_1", sums[0], first), ("set_2", sums[1], first), ("prefix_key", sums[2], ends)):
                columns[name] = (total[edge[1:]] - total[edge[:-1]]).view(np.int64)
            columns |= {name: np.ascontiguousarray(bits[:, i]) for i, name in enumerate(BITS)}
            yield pa.RecordBatch.from_pydict(columns | {"prefix": W.int64_lists(ends, prefix)})

    return sign


def _linked(shingle_words: int, percent: int):
    """Keep the pairs whose texts ``one`` and ``two`` have similar enough sets."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, _ in W.slices(batches, "one"):
            for batch, two in W.slices(iter([some]), "two"):
                _, one = next(W.slices(iter([batch]), "one"))
                sets = [W.shingle_sets(texts, shingle_words) for texts in (one, two)]
                owner, found = (np.concatenate(parts) for parts in zip(*sets))
                order = np.lexsort((found, owner))
                owner, found = owner[order], found[order]
                shared = owner[1:][(owner[1:] == owner[:-1]) & (found[1:] == found[:-1])]
                shared = np.bincount(shared, minlength=batch.num_rows)
                total = np.bincount(owner, minlength=batch.num_rows)
                yield batch.select(["a", "b"]).filter(pa.array(shared * (100 + percent) >= total * percent))

    return check
