"""Distributed ranks and running totals that avoid a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.runtime import materialize


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    **totals: str,
) -> DataFrame:
    """Add per-group running totals that exclude the current row.

    ``totals`` maps each output name to the column to sum. Rows are range-partitioned and summed
    in parallel. Only the per-partition totals are combined, to offset later partitions, so groups
    can be arbitrarily large.
    """
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    range_key = F.struct(*keys, F.spark_partition_id().alias("range_no"))
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("range", range_key)
    )

    def prefix_sum(column: str, window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))

    offset_window = Window.partitionBy(*(f"range.{key}" for key in keys)).orderBy(
        "range.range_no"
    )
    offsets = (
        partitioned.groupBy("range")
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .withColumns({name: prefix_sum(name, offset_window) for name in totals})
    )
    local_window = Window.partitionBy("range").orderBy(*order)
    sums = {
        name: F.col(name) + prefix_sum(column, local_window)
        for name, column in totals.items()
    }
    return partitioned.join(offsets, "range").withColumns(sums).drop("range")


def rank_values(
    df: DataFrame, value: str, keys: Sequence[str] = (), dense: bool = False
) -> DataFrame:
    """Return each group's distinct values with their ascending ``rank``, nulls last.

    The rank is 1 plus the number of rows with a smaller value or, if ``dense``, 1 plus the
    number of distinct smaller values.
    """
    weight = F.lit(1) if dense else F.count("*")
    distinct_values = df.groupBy(*keys, value).agg(weight.alias("weight"))
    ranked = running_totals(
        distinct_values, [F.asc_nulls_last(value)], keys, smaller="weight"
    )
    return ranked.select(*keys, value, (F.col("smaller") + 1).alias("rank"))
