"""Deduplicate to the latest record per key and the latest file per feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.joins import as_lookup

# Splits a landed file name into prefix, fetch timestamp (e.g. 20250714T091152Z) and suffix.
_TIMESTAMPED_NAME_PATTERN = r"(?s)^(.*?)([0-9]{8}T[0-9]{6}Z)(.*)\z"


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order``. Null keys are equal."""
    return top_per_group(df, keys, [F.desc(column) for column in order], 1).drop(
        "place"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based row number in ``place``.

    Spark applies the limit map-side before the shuffle, so a hot key shuffles at most
    ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("place", row_number).filter(F.col("place") <= count)
    return top_rows.withColumn("place", F.col("place").cast("long"))


def keep_latest_files(files: DataFrame) -> DataFrame:
    """Keep the most recently fetched file of each feed, given one row per ``source_file``.

    A feed is identified by the file name minus its fetch timestamp. Files without a timestamp
    are always kept.
    """
    fetch_ts = F.regexp_extract("source_file", _TIMESTAMPED_NAME_PATTERN, 2)
    feed = F.regexp_replace("source_file", _TIMESTAMPED_NAME_PATTERN, "$1$3")
    recency_rank = F.rank().over(
        Window.partitionBy(feed, fetch_ts == "").orderBy(fetch_ts.desc())
    )
    return (
        files.withColumn("recency", recency_rank).filter("recency = 1").drop("recency")
    )


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Keep only rows from the source files selected by ``keep_latest_files``."""
    latest_files = keep_latest_files(df.select("source_file").distinct())
    return df.join(as_lookup(latest_files), "source_file", "left_semi")
