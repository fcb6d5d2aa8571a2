"""Dropping exported copies of a row without shuffling the rows themselves.

Landed tables may hold the same row twice (a message exported twice, a page
landed twice): copies agree on a key and on every other column. Removing them
with ``distinct`` after flattening shuffles every derived row. Instead, the keys
alone are counted; for the few that repeat, the first position in the input (file and
row) is looked up and stored, and the main pass keeps a row unless it is another copy.

Positions come from the file scan (``sources.tables.read_landed`` exposes
them as ``source_file`` and ``source_row``). Callers whose rows have none, such as
streams, make the derived rows distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloflux.session import scratch_path

POSITION = ["source_file", "source_row"]


def has_positions(df: DataFrame) -> bool:
    return all(c in df.columns for c in POSITION)


def drop_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` (with positions) with one row, the first, per group of copies.

    The repeated keys are written to the shared folder, so Spark knows their size
    when it plans the join: usually a broadcast, else a shuffled join.
    """
    repeated = df.groupBy(*keys).count().where("count > 1").select(*keys)
    first = df.join(repeated, keys, "left_semi").groupBy(*keys).agg(F.min(F.struct(*POSITION)).alias("_first"))
    path = scratch_path(df.sparkSession, "copies")
    first.write.parquet(path)
    tagged = df.join(df.sparkSession.read.schema(first.schema).parquet(path), keys, "left")
    return tagged.where(F.col("_first").isNull() | (F.col("_first") == F.struct(*POSITION))).select(*df.columns)
