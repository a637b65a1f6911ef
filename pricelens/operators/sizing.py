"""Size estimates and partition sizing for stages where input size is a poor proxy for cost."""

import contextlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Rows (of a few hundred bytes each) that a task can sort or aggregate without spilling.
ROWS_PER_TASK = 400_000
# A task that only writes narrow rows to a shuffle can buffer more of them.
ROWS_PER_SPLIT = 1_500_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame; for a stored table, its total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_count or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition before an expensive stage that AQE would coalesce into too few partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *cols)


def read_dense_parquet(
    spark: SparkSession, schema: StructType | str, path: str
) -> DataFrame:
    """Read Parquet with only a few bytes per row, sizing input splits by row count.

    A default-sized split would contain tens of millions of rows, and a task that feeds a wide
    shuffle buffers all of its rows. Split size is a session-level setting, so the files are read
    in a separate session to leave the caller's configuration unchanged.
    """
    df = spark.read.schema(schema).parquet(path)
    # Skip the count for small inputs, whose size in bytes is below the row target for one split.
    if (
        estimate_size_bytes(df) < ROWS_PER_SPLIT
        or (row_count := df.count()) < ROWS_PER_SPLIT
    ):
        return df
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A reused session also lists static configs, which can only be set at application startup.
        with contextlib.suppress(AnalysisException):
            session.conf.set(name, value)
    cores = spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.files.minPartitionNum", max(cores, row_count // ROWS_PER_SPLIT + 1)
    )
    # A union inherits its first DataFrame's session, so the result stays in the caller's session.
    return df.limit(0).union(session.read.schema(schema).parquet(path))


def repartition_by_row_count(
    df: DataFrame, row_count: int, *cols: str | Column
) -> DataFrame:
    """Repartition for a stage that processes ``row_count`` rows, scaling partitions to match."""
    return df.repartition(_get_partition_count(df.sparkSession, row_count), *cols)


def range_partition_by_row_count(
    df: DataFrame, row_count: int, *cols: str
) -> DataFrame:
    """Range-partition for ``row_count`` rows, so sorting by ``cols`` needs no further shuffle."""
    return df.repartitionByRange(
        _get_partition_count(df.sparkSession, row_count), *cols
    )


def repartition_stored(df: DataFrame, *cols: str) -> DataFrame:
    """Apply ``repartition_by_row_count`` to a materialized DataFrame, which is cheap to count."""
    return repartition_by_row_count(df, df.count(), *cols)


def _get_partition_count(spark: SparkSession, row_count: int) -> int:
    return max(spark.sparkContext.defaultParallelism, row_count // ROWS_PER_TASK + 1)
