"""Data quality checks. Each ``check_`` function returns violations; an empty result is a pass."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.frames import drop_null_rows, union_all
from pricelens.operators.joins import (
    filter_by_keys,
    fits_broadcast_count,
    distinct_keys,
    fits_broadcast,
)
from pricelens.operators.sizing import repartition_by_row_count


class ForeignKey(NamedTuple):
    """A column whose non-null values must occur in a column of a parent table."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableChecks:
    """The data quality checks declared for one table.

    ``key`` must be unique. A single-column key gets a ``unique`` check, which ignores nulls; a
    composite key gets a ``grain`` check, which treats nulls as equal. The ``foreign_key`` column
    must be part of ``key``.
    """

    table: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    minimum: Mapping[str, int] = field(default_factory=dict)
    foreign_key: ForeignKey | None = None

    def __post_init__(self):
        if self.foreign_key and self.foreign_key.column not in self.key:
            raise ValueError(
                f"{self.foreign_key.column} is not part of the key of {self.table}"
            )


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per null in a required column, with its name in ``missing_column``."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.col(c).isNull(), c) for c in columns))
    )
    return df.withColumn("missing_column", F.explode(null_columns))


def check_unique(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return duplicate non-null values with their ``row_count`` and any extra aggregates."""
    return check_grain(drop_null_rows(df, column), [column], *extra_aggs)


def check_grain(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate composite keys with their ``row_count`` and any extra aggregates.

    ``df`` is counted first to size the aggregation's partitions, so it should be materialized.
    """
    partitioned = repartition_by_row_count(df, df.count(), *columns)
    key_counts = partitioned.groupBy(*columns).agg(
        F.count("*").alias("row_count"), *extra_aggs
    )
    return key_counts.filter(F.col("row_count") > 1)


def check_range(df: DataFrame, column: str, min_value: int) -> DataFrame:
    """Return rows where ``column`` is less than ``min_value``. Nulls pass."""
    return df.filter(F.col(column) < min_value)


def check_relationship(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return orphan rows, whose non-null foreign key ``column`` has no match in the parent."""
    non_null = drop_null_rows(df, column)
    parent_keys = parent.select(
        F.col(parent_column).alias(column), F.lit(True).alias("is_known")
    )
    if fits_broadcast(parent_keys):
        return non_null.join(F.broadcast(parent_keys), column, "left_anti")
    # Spark would push a shuffled anti join below a deduplication, where the keys are still skewed.
    return (
        non_null.join(parent_keys, column, "left")
        .filter("is_known IS NULL")
        .drop("is_known")
    )


def quality_report(
    reader: Callable[[str], DataFrame],
    suite: Iterable[TableChecks],
    stored: bool = False,
) -> DataFrame:
    """Return one row per declared check with its failure count, scanning each table once.

    ``reader`` loads a table by name. If ``stored`` is set, large tables are rescanned to reduce
    shuffle size: key hashes are shuffled first, and full keys only where the hash is duplicated.
    """
    return union_all(_table_report(checks, reader, stored) for checks in suite)


def _split_by_hash(
    df: DataFrame, key: Sequence[str], n_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows by key hash into duplicate candidates and rows whose key is known to be unique."""
    hashed = df.withColumn("key_hash", F.xxhash64(*key))
    hash_counts = (
        repartition_by_row_count(hashed.select("key_hash"), n_rows, "key_hash")
        .groupBy("key_hash")
        .count()
    )
    dup_hashes = distinct_keys(hash_counts.filter("count > 1"), "key_hash")
    return filter_by_keys(hashed, dup_hashes), hashed.join(
        dup_hashes, "key_hash", "left_anti"
    )


def _table_report(
    checks: TableChecks, reader: Callable[[str], DataFrame], stored: bool
) -> DataFrame:
    """Count violations per key, then roll them up by foreign key and finally for the table."""
    violations = {("not_null", c): F.col(c).isNull() for c in checks.not_null}
    violations |= {
        ("minimum", c): F.col(c) < min_value for c, min_value in checks.minimum.items()
    }
    count_cols = {check: f"faults_{i}" for i, check in enumerate(violations)}

    is_composite = len(checks.key) > 1
    is_dup = (F.count("*") > 1) & (
        F.lit(is_composite) | F.col(checks.key[0]).isNotNull()
    )
    count_cols["grain" if is_composite else "unique", ",".join(checks.key)] = "repeats"

    def count_violations(
        df: DataFrame, group_cols: Sequence[str], dup_flag: Column
    ) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.count("*").alias("checked_rows"),
            dup_flag.cast("long").alias("repeats"),
            *(
                F.count_if(cond).alias(count_cols[check])
                for check, cond in violations.items()
            ),
        )

    df = reader(checks.table)
    if stored and not fits_broadcast_count(n_rows := df.count()):
        candidate_df, unique_df = _split_by_hash(df, checks.key, n_rows)
        fk_cols = [checks.foreign_key.column] if checks.foreign_key else []
        parts = [
            count_violations(candidate_df, checks.key, is_dup),
            count_violations(unique_df, fk_cols, F.lit(False)),
        ]
        counts = union_all(parts)
    else:
        counts = count_violations(df, checks.key, is_dup)

    def sum_counts() -> list[Column]:
        return [
            F.zeroifnull(F.sum(c)).alias(c)
            for c in ("checked_rows", *count_cols.values())
        ]

    if checks.foreign_key:
        column, parent, parent_column = checks.foreign_key
        parent_keys = (
            reader(parent).select(F.col(parent_column).alias("known")).distinct()
        )
        is_orphan = F.col(column).isNotNull() & F.col("known").isNull()
        counts = (
            counts.groupBy(column)
            .agg(*sum_counts())
            .join(parent_keys, F.col(column) == F.col("known"), "left")
            .withColumn("orphans", F.when(is_orphan, F.col("checked_rows")))
        )
        count_cols["relationship", column] = "orphans"

    results = ", ".join(
        f"'{kind}', '{cols}', {name}" for (kind, cols), name in count_cols.items()
    )
    return (
        counts.agg(*sum_counts())
        .selectExpr(
            f"stack({len(count_cols)}, {results}) AS (check_kind, column_names, failures)",
            "checked_rows",
        )
        .select(
            F.lit(checks.table).alias("table_name"),
            "check_kind",
            "column_names",
            "failures",
            (F.col("failures") == 0).alias("passed"),
            "checked_rows",
        )
    )
