"""File writers: clustered Parquet, and a lossless JSON Lines export."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.storage import StoragePath

# Parquet stores min/max statistics per row group and page. Making these smaller than the default
# leaves fewer distinct sort column values in each, which improves data skipping.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 32 * 1024 * 1024,
    "parquet.page.row.count.limit": 2048,
}

_JSON_LINES_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_EXPORT_MARKER = "_EXPORT"


def write_clustered(
    df: DataFrame, path: str, cluster_by: Sequence[str], sort: bool = True
) -> None:
    """Write Parquet files that are each sorted by ``cluster_by`` to enable data skipping.

    Sorting within partitions avoids a shuffle. It also keeps the column in the data files, whereas
    directory partitioning would turn ``'0813'`` into a number and ``''`` into null. Pass
    ``sort=False`` if the rows already arrive in long sorted runs.
    """
    if cluster_by and sort:
        df = df.sortWithinPartitions(*cluster_by)
    df.write.options(**(_PARQUET_WRITE_OPTIONS if cluster_by else {})).parquet(
        path, compression="zstd"
    )


def write_json_landing(df: DataFrame, path: str) -> None:
    """Export rows as UTF-8 JSON Lines, preserving null fields and microsecond precision.

    The target directory ends up containing only this export, so any JSON reader can load it. Data
    is written to a sibling staging directory and swapped in once complete; any previous export is
    kept as a hidden sibling backup. Raises FileExistsError if the target is non-empty and is not
    an export.
    """
    target_dir = StoragePath(df.sparkSession, path)
    if target_dir.names("*") and not (target_dir / _EXPORT_MARKER).exists():
        raise FileExistsError(f"{path} holds something other than an export")
    parent, _, name = target_dir.qualified().rpartition("/")
    staging_dir, backup_dir = (
        StoragePath(df.sparkSession, f"{parent}/.{name}.{state}-{uuid.uuid4().hex}")
        for state in ("draft", "replaced")
    )
    df.write.options(**_JSON_LINES_OPTIONS).json(
        str(staging_dir), ignoreNullFields=False
    )
    (staging_dir / _EXPORT_MARKER).write_text("")
    if target_dir.exists():
        target_dir.move_to(backup_dir)
    staging_dir.move_to(target_dir)


def read_json_landing(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON Lines export. A malformed record fails the job."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_JSON_LINES_OPTIONS)
        .json(path)
    )
