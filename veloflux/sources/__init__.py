"""Readers for the landed tables and the snapshot message stream."""

from veloflux.sources.stream import read_snapshot_stream
from veloflux.sources.tables import read_landed

__all__ = ["read_landed", "read_snapshot_stream"]
