"""Replay historical data to a stream in batches, for a backfill or a restart recovery test.

Each generator stages all batches in one Spark job. It then moves them into the stream's input
directory one at a time, yielding after each so the caller can run the stream between batches.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.runtime import new_scratch_dir
from pricelens.sources.archive import restore_files
from pricelens.sources.storage import StoragePath


def replay_files(
    archive_df: DataFrame, target_dir: str, num_batches: int
) -> Iterator[int]:
    """Replay archived files into a landing directory in batches."""
    staging_dir = new_scratch_dir(archive_df.sparkSession, "deliveries")
    restore_files(
        archive_df,
        staging_dir,
        F.format_string("delivery=%d", _round_robin_batch_id(num_batches)),
    )
    yield from _publish_batches(
        archive_df.sparkSession, staging_dir, target_dir, num_batches
    )


def replay_rows(df: DataFrame, target_dir: str, num_batches: int) -> Iterator[int]:
    """Replay a stored table's rows into a directory as batches of Parquet files."""
    staging_dir = new_scratch_dir(df.sparkSession, "deliveries")
    df.withColumn("delivery", _round_robin_batch_id(num_batches)).write.parquet(
        staging_dir, partitionBy="delivery"
    )
    yield from _publish_batches(df.sparkSession, staging_dir, target_dir, num_batches)


def _round_robin_batch_id(num_batches: int) -> Column:
    """Assign batch IDs round-robin to get evenly sized batches without counting rows first.

    A stored table is always scanned in the same order, so assignment is stable across task retries.
    """
    return F.monotonically_increasing_id() % num_batches


def _publish_batches(
    spark: SparkSession, staging_dir: str, target_dir: str, num_batches: int
) -> Iterator[int]:
    target_path = StoragePath(spark, target_dir)
    target_path.make_folder()
    replay_id = staging_dir.rpartition("/")[2]
    for batch_id in range(num_batches):
        batch_path = StoragePath(spark, f"{staging_dir}/delivery={batch_id}")
        if batch_path.exists():
            batch_path.move_to(target_path / f"{replay_id}-{batch_id}")
        yield batch_id
