"""List landing directories as one row per file, and read them as ``source_file`` and ``content``.

Spark's built-in file sources silently skip empty files and names starting with ``_`` or ``.``.
To filter only by glob pattern, tasks list and open the files through Arrow instead. Jobs filter
the listing by file name, so the content of excluded files is never read.
"""

from collections.abc import Iterator
from datetime import datetime
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.payloads import parse_object
from pricelens.operators.frames import compute_once
from pricelens.operators.sizing import repartition_for_parallelism
from pricelens.runtime import materialize
from pricelens.sources.storage import StoragePath

Batches = Iterator[pa.RecordBatch]

FILE_LISTING_SCHEMA = "folder string, path string, source_file string"
MALFORMED_JSON_REASON = "not one JSON object"

_BATCH_BYTES = 8 * 1024 * 1024
_FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    # By default a stream ignores files that are a week older than the newest it has seen.
    "maxFileAge": "36500d",
}


def find_files(
    spark: SparkSession, path: str, pattern: str = "*", recursive: bool = False
) -> DataFrame:
    """Lazily list files whose names match a glob; listing runs when the DataFrame is evaluated."""
    uri = StoragePath(spark, path).arrow_uri()

    def list_matching_files(batches: Batches) -> Batches:
        for _ in batches:
            fs, root = pyarrow.fs.FileSystem.from_uri(uri)
            selector = pyarrow.fs.FileSelector(
                root, allow_not_found=True, recursive=recursive
            )
            matches = [
                {"folder": uri, "path": entry.path, "source_file": entry.base_name}
                for entry in fs.get_file_info(selector)
                if entry.is_file and fnmatchcase(entry.base_name, pattern)
            ]
            yield from pa.Table.from_pylist(matches).to_batches(10_000)

    return spark.range(0, 1, numPartitions=1).mapInArrow(
        list_matching_files, FILE_LISTING_SCHEMA
    )


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Materialize a non-recursive listing of matching files; empty if the directory is missing."""
    return materialize(find_files(spark, path, pattern))


def read_files(listing_df: DataFrame) -> DataFrame:
    """Read the listed files in parallel into ``source_file``, ``size_bytes`` and ``content``."""

    def read_partition(batches: Batches) -> Batches:
        filesystems, buffer, buffered_bytes = {}, [], 0
        for entry in (row for batch in batches for row in batch.to_pylist()):
            if entry["folder"] not in filesystems:
                filesystems[entry["folder"]], _ = pyarrow.fs.FileSystem.from_uri(
                    entry["folder"]
                )
            with filesystems[entry["folder"]].open_input_file(entry["path"]) as file:
                content = file.read()
            size = len(content)
            buffer.append(
                dict(source_file=entry["source_file"], size_bytes=size, content=content)
            )
            if (buffered_bytes := buffered_bytes + size) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    schema = "source_file string, size_bytes bigint, content binary"
    return repartition_for_parallelism(listing_df, "path").mapInArrow(
        read_partition, schema
    )


def scan_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read all files in a directory whose names match a glob (non-recursive)."""
    return read_files(list_files(spark, path, pattern))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int
) -> DataFrame:
    """Stream rows from Parquet files that arrive in a directory or its subdirectories.

    A backlog is processed in micro-batches of ``batch_bytes``, so a failure replays only one batch.
    """
    StoragePath(spark, path).make_folder()
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.options(**_FILE_STREAM_OPTIONS).parquet(path)


def decode_content(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with decoded ``text``, which is null for invalid UTF-8."""
    return compute_once(
        files_df, text=F.expr("try_validate_utf8(string(content))")
    ).drop("content")


def scan_json_documents(files_df: DataFrame, schema: str) -> DataFrame:
    """Parse each file into ``document`` using ``schema``. A malformed file fails the job."""
    document = F.coalesce(
        parse_object("text", schema), raise_file_error(MALFORMED_JSON_REASON)
    )
    return compute_once(decode_content(files_df), document=document)


def document_faults(files_df: DataFrame) -> DataFrame:
    """Return ``source_file`` and ``reason`` for each file ``scan_json_documents`` would reject."""
    malformed_df = decode_content(files_df).filter(
        parse_object("text", "any_field string").isNull()
    )
    reason = F.when(F.col("text").isNull(), "not UTF-8").otherwise(
        MALFORMED_JSON_REASON
    )
    return malformed_df.select("source_file", reason.alias("reason"))


def raise_file_error(reason: str) -> Column:
    """Return an expression that fails the job with an error naming the source file."""
    return F.raise_error(F.format_string(f"malformed file %s: {reason}", "source_file"))


def add_load_timestamp(df: DataFrame, loaded_at: datetime | Column) -> DataFrame:
    """Add the same ``loaded_at`` timestamp to every row of a load."""
    return df.withColumn("loaded_at", F.lit(loaded_at))
