"""Start streaming queries with an available-now or processing-time trigger."""

import json

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricelens.sources.storage import StoragePath
from pricelens.sources.warehouse import Warehouse
from pricelens.tables import Table


def start_stream(
    writer: DataStreamWriter, warehouse: Warehouse, table: Table, every: str | None
) -> StreamingQuery:
    """Start the stream that maintains a table, resuming from the table's checkpoint.

    With an interval such as ``"5 minutes"``, the query runs until it is stopped. Otherwise it
    processes all available data and then terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = str(_checkpoint(warehouse, table))
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_dir).start()
    )


def get_stream_id(warehouse: Warehouse, table: Table) -> str | None:
    """What tells the table's stream from one with other saved progress; restarts keep it."""
    metadata_path = _checkpoint(warehouse, table) / "metadata"
    return (
        json.loads(metadata_path.read_text())["id"] if metadata_path.exists() else None
    )


def _checkpoint(warehouse: Warehouse, table: Table) -> StoragePath:
    return StoragePath(warehouse.spark, f"{warehouse.folder(table)}/_checkpoint")
