"""File archives: landing files compacted into a table of ``source_file`` and ``content``.

Compaction keeps millions of small files cheap to store and list. Restoring an archive to a
directory lets the loaders reprocess historical files for a backfill or a test run.
"""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow.fs
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricelens.sources.landing import raise_file_error
from pricelens.sources.storage import StoragePath

_STAGING_DIR = ".drafts"


def to_landing_files(archive_df: DataFrame) -> DataFrame:
    """Convert an archive to the schema of a landing directory scan."""
    content = F.col("content").cast("binary")
    size = F.octet_length(content).cast("long")
    return archive_df.select(
        "source_file", size.alias("size_bytes"), content.alias("content")
    )


def restore_files(
    archive_df: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write each archived file to ``folder``, or its ``subfolder``, from the executors.

    Files are written to a staging directory and then moved into place. Existing files are
    skipped, so task retries are idempotent.
    """
    root = StoragePath(archive_df.sparkSession, folder)
    (root / _STAGING_DIR).make_folder()
    root_uri = root.arrow_uri()

    def write_partition(rows: Iterator[Row]) -> None:
        fs, root_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for relative_path, content in rows:
            target_path = f"{root_path}/{relative_path}"
            if fs.get_file_info(target_path).is_file:
                continue
            fs.create_dir(posixpath.dirname(target_path))
            temp_path = f"{root_path}/{_STAGING_DIR}/{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            fs.move(temp_path, target_path)

    file_name = F.col("source_file")
    is_invalid_name = file_name.contains("/") | file_name.isin("", ".", "..")
    base_name = F.when(is_invalid_name, raise_file_error("not a base name")).otherwise(
        file_name
    )
    parts = [base_name] if subfolder is None else [subfolder, base_name]
    files_df = archive_df.select(
        F.concat_ws("/", *parts).alias("name"), F.col("content").cast("binary")
    )
    # foreachPartition streams a few rows at a time; an Arrow batch would hold thousands of files.
    files_df.foreachPartition(write_partition)
