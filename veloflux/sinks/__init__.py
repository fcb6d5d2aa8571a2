"""Writers: the table store and snapshot message publishing."""

from veloflux.sinks.messages import publish_snapshots
from veloflux.sinks.store import TableStore

__all__ = ["TableStore", "publish_snapshots"]
