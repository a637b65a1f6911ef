"""Append newly landed files to a raw table with exactly-once semantics.

New file paths are first appended to a queue stored as a Parquet table. A stream consumes the
queue and reads the files, so it ingests exactly the same files as a batch load would.
"""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.runtime import new_scratch_dir
from pricelens.sources.feeds import Feed
from pricelens.sources.landing import (
    FILE_LISTING_SCHEMA,
    find_files,
    read_files,
    read_parquet_stream,
)
from pricelens.sources.warehouse import Warehouse
from pricelens.streaming.triggers import start_stream
from pricelens.tables import Table

# Queue bytes read per micro-batch, on the order of a hundred thousand file paths.
_QUEUE_BYTES_PER_BATCH = 8 * 1024 * 1024
_NAMES_PER_QUEUE_FILE = 50_000


def get_ingest_dir(warehouse: Warehouse, table: Table) -> str:
    """Return a raw table's ingest output directory, which downstream streams can read."""
    return f"{warehouse.folder(table)}/ingested"


def incremental_ingest(
    warehouse: Warehouse,
    landing_dir: str,
    feed: Feed,
    loaded_at: datetime | None = None,
) -> None:
    """Ingest files that landed in a feed's directory or its subdirectories since the last run.

    The first run ingests every file. Once committed, the rows replace any table written by a batch
    load. A malformed file fails every run until it is fixed, and source files are never moved or
    deleted. Rows are stamped with ``loaded_at``, defaulting to the micro-batch timestamp.
    Deduplication is left to staging, which keeps the latest revision regardless of arrival order.
    """
    spark, table = warehouse.spark, feed.table
    queue_dir = f"{warehouse.folder(table)}/queue"
    ingest_dir = get_ingest_dir(warehouse, table)
    queue_df = read_parquet_stream(
        spark, queue_dir, FILE_LISTING_SCHEMA, _QUEUE_BYTES_PER_BATCH
    )

    files_df = find_files(spark, feed.folder(landing_dir), feed.pattern, recursive=True)
    new_files_df = files_df.join(
        spark.read.schema(FILE_LISTING_SCHEMA).parquet(queue_dir), "path", "left_anti"
    )
    if not new_files_df.isEmpty():
        new_files_df.write.option("maxRecordsPerFile", _NAMES_PER_QUEUE_FILE).parquet(
            queue_dir, mode="append"
        )

    raw_df = feed.raw_rows(read_files(queue_df), loaded_at or F.current_timestamp())
    writer = raw_df.writeStream.format("parquet").option("path", ingest_dir)
    start_stream(writer, warehouse, table, every=None).awaitTermination()

    current_version = warehouse.current(table)
    if current_version and current_version.folder == ingest_dir:
        warehouse.register(table, current_version)
    elif (
        not current_version
        or not spark.read.schema(table.ddl).parquet(ingest_dir).isEmpty()
    ):
        warehouse.attach(table, ingest_dir)


def start_continuous_ingest(
    warehouse: Warehouse, landing_dir: str, feed: Feed, every: str
) -> StreamingQuery:
    """Run the ingest at an interval such as ``"5 minutes"``, until it is stopped or fails."""
    trigger_df = warehouse.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )
    writer = trigger_df.writeStream.foreachBatch(
        lambda *_: incremental_ingest(warehouse, landing_dir, feed)
    )
    checkpoint_dir = new_scratch_dir(warehouse.spark, "ticks")
    return writer.trigger(processingTime=every).start(checkpointLocation=checkpoint_dir)
