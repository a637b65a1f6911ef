"""General-purpose DataFrame helpers."""

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(cast(NULL AS array<struct<{schema}>>)) LIMIT 0")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def count_rows_by_frame(**dfs: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its keyword."""
    tagged = (df.select(F.lit(True).alias(name)) for name, df in dfs.items())
    return union_all(tagged).agg(*(F.count(name).alias(name) for name in dfs))


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows as a string."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
    return str(df.agg(F.sum(row_hash)).first()[0])


def has_same_rows(distinct_df: DataFrame, other_df: DataFrame) -> bool:
    """Compare DataFrames by row count and 64-bit checksum. The first must have no duplicates."""
    columns = distinct_df.columns
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).alias("row_hash")
    sides = [(distinct_df, 1), (other_df, -1)]
    hashes = union_all(
        df.select(row_hash, F.lit(sign).alias("side")) for df, sign in sides
    )
    return not any(hashes.agg(F.sum("side"), F.bit_xor("row_hash")).first())


def with_constants(df: DataFrame, **constants) -> DataFrame:
    """Prepend literal columns, such as a label identifying what the rows describe."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in constants.items()), "*"
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column, using filters that allow predicate pushdown."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumns``, Spark inlines an expression into every filter that references its
    column, which can repeat a JSON parse several times. A generator prevents that inlining.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(fields)))
