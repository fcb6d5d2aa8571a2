"""Bike-share station analytics on Spark.

The package turns raw bike-share feeds (paged open-data responses, GBFS
documents, rain forecasts) and the snapshot messages built from them into
station readings, and from those into hourly availability, live status, daily
occupancy and rain-adjusted predictions. Every operator is a plain
``DataFrame -> DataFrame`` function built on Spark's own expressions, so the
same code serves batch jobs and Structured Streaming queries.

Layout:

* ``functions``  - column expressions: JSON parsing, time parsing, loose integers
* ``sources``    - readers for landed tables and the snapshot stream
* ``sinks``      - the table store (replace / keyed upsert) and message publishing
* ``operators``  - the data operators (decode, normalise, merge, aggregate, join)
* ``plans``      - the jobs a data team runs, composed from the operators
* ``streaming``  - the long-running streaming queries
"""

from veloflux.session import prepare, shared_dir

__all__ = ["prepare", "shared_dir"]
