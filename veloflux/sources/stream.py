"""The snapshot message stream.

In production the messages come from a Kafka topic; Spark's Kafka source gives
exactly the envelope columns of ``SNAPSHOT_ENVELOPE``. Files in that shape (an
export of the topic, or files landed over time) can stand in for it: the file
source picks up new files on each trigger and records which it has read in the
query checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloflux.schemas import LANDED_TABLES, SNAPSHOT_ENVELOPE
from veloflux.session import prepare
from veloflux.sources.tables import table_path


def stream_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Landed table ``name`` inside ``folder`` as a stream, be it one Parquet file or a folder of them."""
    # A file stream refuses the plain path of a single file but takes a pattern that matches it.
    pattern = table_path(folder, f"{{{name}}}")
    return prepare(spark).readStream.schema(LANDED_TABLES[name]).parquet(pattern)


def read_snapshot_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    starting: str = "earliest",
    offsets_location: str | None = None,
    **options: str,
) -> DataFrame:
    """Open the snapshot stream.

    ``fmt="kafka"`` reads a topic: pass ``kafka.bootstrap.servers`` and
    ``subscribe`` in ``options``; ``starting`` becomes ``startingOffsets``
    ("latest" reads only messages that arrive after the first start; a restart
    resumes from the checkpoint either way).

    Any file format reads ``path`` as a folder of envelope files; use
    ``pathGlobFilter`` to select files and ``maxFilesPerTrigger`` to bound a
    micro-batch. ``starting="latest"`` skips the messages already present when
    the query first starts: their newest offset per partition is recorded at
    ``offsets_location`` (keep it with the query's checkpoint) and later
    messages pass.
    """
    prepare(spark)
    reader = spark.readStream
    if fmt == "kafka":
        reader = reader.format("kafka").option("startingOffsets", starting)
        return reader.options(**options).load()
    stream = reader.format(fmt).schema(SNAPSHOT_ENVELOPE).options(**options).load(path)
    if starting == "latest":
        if not offsets_location:
            raise ValueError("starting='latest' on files needs offsets_location")
        offsets = starting_offsets(spark, path, offsets_location, fmt, **options)
        stream = after_offsets(stream, offsets)
    return stream


def starting_offsets(
    spark: SparkSession, envelope_folder: str, location: str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Newest offset per partition when a file-backed stream first starts.

    A topic read with ``startingOffsets=latest`` skips what is already there;
    files have no such option, so the newest offset of each partition is
    recorded once, as a small table at ``location``, and reused on every
    restart. Returns (partition, start_offset).
    """
    try:
        return spark.read.parquet(location)
    except AnalysisException:
        reader = spark.read.format(fmt).options(**options).schema(SNAPSHOT_ENVELOPE)
        existing = reader.load(envelope_folder).select("partition", "offset")
        newest = existing.groupBy("partition").agg(F.max("offset").alias("start_offset"))
        newest.write.mode("errorifexists").parquet(location)
        return spark.read.parquet(location)


def after_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages newer than the recorded per-partition offsets.

    ``offsets`` holds one row per topic partition, so it is broadcast; a
    partition that did not exist at the start passes whole.
    """
    joined = messages.join(F.broadcast(offsets), "partition", "left")
    newer = F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset"))
    return joined.where(newer).drop("start_offset")
