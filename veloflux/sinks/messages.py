"""Publishing snapshot messages, keyed by city.

To a Kafka topic (``fmt="kafka"``, with ``topic`` and
``kafka.bootstrap.servers`` options) the producer's key partitioner sends each
city to one partition. To files, messages are written partitioned by city, so
each city's messages land in one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_snapshots(messages: DataFrame, path: str | None = None, fmt: str = "parquet", **options: str) -> None:
    """Write messages (city, poll_id, key, value, ...) to a topic or a folder."""
    if fmt == "kafka":
        messages.select("key", "value").write.format("kafka").options(**options).save()
        return
    (
        messages.select("city", "poll_id", "key", "value", "n_stations")
        .hint("rebalance", "city")
        .write.format(fmt)
        .options(**options)
        .mode("append")
        .partitionBy("city")
        .save(path)
    )
