"""Mixing sources to target weights by Poisson replication.

A source that should give more text than it has is repeated, one that should give
less is thinned: each document appears k times, k drawn from a Poisson distribution
whose mean is the source's target size over its actual size. The draw inverts the
distribution at a hash of seed, id and text, so it needs no random state, and a lost
task repeats it exactly. Sizes are counted in characters, with one more for each
document's end. The mix is then dealt out and ordered by another hash.

Defined results for odd input: a NULL source is a source of its own; NULL texts are empty
ones; repeated rows get equal draws; an empty table gives an empty table; a target
weight for an absent source is ignored, and a source without a weight is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloflux.llm.storage import stored


def tempered_weights(documents: DataFrame, power: float = 0.7) -> DataFrame:
    """(source, weight): shares of text raised to ``power``, which lifts small sources without a list of targets."""
    return _sizes(documents).select("source", F.pow("size", F.lit(power)).alias("weight"))


def mix_sources(documents: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """``documents`` replicated to the target ``weights`` and shuffled; adds copy_number, from 1.

    The expected size of the mix is ``epochs`` times that of the sources with a weight.
    """
    documents = documents.drop("copy_number")
    sizes = _sizes(documents).alias("s").join(
        weights.select(F.col("source").alias("target"), F.col("weight").cast("double").alias("weight")),
        F.col("s.source").eqNullSafe(F.col("target")),
    )
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / totals.select("all_weight").scalar() * totals.select("all_size").scalar() * epochs / F.col("size")
    # One row per source; once it is written, Spark knows its size and broadcasts it, so no text is shuffled by source.
    steps = stored(sizes.select("target", rate.alias("rate")).select("target", _poisson_steps().alias("steps")), "source-rates")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0**-53)
    copies = F.size(F.filter("steps", lambda step: step <= draw))
    drawn = documents.join(steps, F.col("source").eqNullSafe(F.col("target"))).withColumn("copy_number", copies)
    mixed = drawn.where("copy_number > 0").select(
        *documents.columns, F.explode(F.sequence(F.lit(1), F.col("copy_number"))).alias("copy_number")
    )
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy_number")
    return mixed.repartition(place).sortWithinPartitions(place)


def _sizes(documents: DataFrame) -> DataFrame:
    return documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))


def _poisson_steps():
    """P(k <= 0), P(k <= 1), ... of the Poisson distribution with mean ``rate``, up to where the rest is negligible."""
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    start = F.struct(-F.col("rate"), F.exp(-F.col("rate")), F.array(F.exp(-F.col("rate"))))
    start = start.cast("struct<log:double,total:double,steps:array<double>>")

    def step(state, k):
        log = state.log + F.log(F.col("rate")) - F.log(k)
        total = state.total + F.exp(log)
        return F.struct(log.alias("log"), total.alias("total"), F.concat(state.steps, F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state.steps)
