"""Text column expressions, and a helper for joining per-key results back to their documents."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are many times larger than their chunk and should fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
CHUNK_TEXTS = 256


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into chunks of about ``CHUNK_BYTES``, keeping even oversized texts intact."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = min(
            np.searchsorted(end_offsets, end_offsets[start] + CHUNK_BYTES),
            start + CHUNK_TEXTS,
        )
        yield texts[start:stop]
        start = stop


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as an Arrow UDF.

    Only the text is sent to the Python worker. ``func`` must return one value per text, and never
    receives a null or an empty chunk.
    """

    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(texts)])

    return F.arrow_udf(map_chunks, return_type)(sanitized_text())


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def attach(
    docs_df: DataFrame,
    key: Column,
    results_df: DataFrame,
    build_columns: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Join results computed on a narrow projection back to the documents, shuffling text once.

    ``key`` is a struct, which makes the join null-safe, and ``results_df`` has one row per key.
    Unmatched documents are dropped. ``build_columns`` receives the result as a struct and the
    document's zero-based row number within its key, and returns the columns to add.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    rank_col = temp_column_name()
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    # Stored keys become nullable. Casting inside the join would cost the window another shuffle.
    join_key = key.cast(results_df.schema["key"].dataType)
    keyed_docs_df = docs_df.select(
        "*", join_key.alias(key_col), row_hash.alias(rank_col)
    )
    keyed_results_df = results_df.select(
        F.col("key").alias(key_col),
        F.struct(*results_df.drop("key").columns).alias(result_col),
    )
    rank_in_key = F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col)) - 1
    return (
        keyed_docs_df.join(keyed_results_df, key_col)
        .withColumn(rank_col, rank_in_key)
        .withColumns(build_columns(F.col(result_col), F.col(rank_col)))
        .drop(key_col, result_col, rank_col)
    )
