"""Join helpers for nullable, skewed and low-cardinality keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.frames import compute_once
from pricelens.operators.sizing import (
    estimate_size_bytes,
    get_shuffle_partitions,
    repartition_by_row_count,
)
from pricelens.runtime import materialize

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 200_000
MAX_SALTS = 256


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that treats null keys as equal."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def keys_match(left: Sequence[str], right: Sequence[str]) -> str:
    """Build a null-safe SQL join condition for large tables. The key types must match.

    Spark sorts fastest on the 8-byte prefix of the first join key, so a hash is compared first.
    """
    hash_condition = f"xxhash64({', '.join(left)}) = xxhash64({', '.join(right)})"
    return " AND ".join(
        [hash_condition, *(f"{lhs} <=> {rhs}" for lhs, rhs in zip(left, right))]
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys``."""
    return null_safe_join(df, keys, keys.columns, "left_semi")


def get_changed_rows(
    stored: DataFrame, new: DataFrame, keys: Sequence[str], complete: bool = False
) -> DataFrame:
    """Return inserted and updated rows, with their stored non-key values in ``previous``.

    ``previous`` is null for inserts. If ``complete`` is set, ``new`` is treated as a full
    snapshot, and stored keys missing from it are also returned, flagged as ``removed``.
    """
    values = F.struct(*stored.drop(*keys).columns)
    before = stored.select(
        *(F.col(k).alias(f"stored_{k}") for k in keys), values.alias("previous")
    )
    condition = F.expr(keys_match(keys, [f"stored_{key}" for key in keys]))
    return (
        new.select(*keys, values.alias("latest"))
        .join(before, condition, "full" if complete else "left")
        .filter("NOT latest <=> previous")
        .select(
            *(F.coalesce(key, f"stored_{key}").alias(key) for key in keys),
            "latest.*",
            "previous",
            F.isnull("latest").alias("removed"),
        )
    )


def outer_join_versions(
    stored: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two versions, with non-key values in ``previous`` and ``latest`` structs.

    A struct is null if its side lacks the key. Both sides are counted first to size the join's
    partitions.
    """
    values = F.struct(*stored.drop(*keys).columns)
    n_rows = stored.unionByName(new).count()
    aliases = {key: f"stored_{key}" for key in keys}
    old_hash = F.xxhash64(*aliases.values())
    new_hash = F.xxhash64(*keys)
    before = stored.select(*keys, values.alias("previous")).withColumnsRenamed(aliases)
    after = new.select(*keys, values.alias("latest"))
    # Comparisons inside an array are not treated as join keys, so partitioning by hash is enough.
    condition = (new_hash == old_hash) & F.array_min(
        F.array(
            *(F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
        )
    )
    return (
        repartition_by_row_count(after, n_rows, new_hash)
        .join(repartition_by_row_count(before, n_rows, old_hash), condition, "full")
        .select(
            *(F.coalesce(key, aliases[key]).alias(key) for key in keys),
            "previous",
            "latest",
        )
    )


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame's files are within the size limit.

    The other side of the join then needs no shuffle, regardless of skew. Above the limit, the join
    is shuffled and adaptive query execution splits its hot keys.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def as_lookup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that its size is known, then broadcast it if it is small."""
    return broadcast_if_small(materialize(df))


def fits_broadcast_count(n_rows: int) -> bool:
    """Check the broadcast row limit. Keys compress too well for file size to be reliable."""
    return n_rows <= BROADCAST_LIMIT_ROWS


def broadcast_if_few(df: DataFrame) -> DataFrame:
    """Count a materialized DataFrame and hint broadcast within the row limit, else sort-merge."""
    return F.broadcast(df) if fits_broadcast_count(df.count()) else df.hint("merge")


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Materialize the distinct combinations of ``columns`` for use with ``filter_by_keys``."""
    return broadcast_if_few(materialize(df.select(*columns).distinct()))


def fan_out_join(
    facts: DataFrame, lookup: DataFrame, key: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Inner join a large fact table to a lookup table with few keys and many rows per key.

    A plain shuffle on ``key`` would limit parallelism to the number of keys. If the lookup is
    small enough to broadcast, the facts are repartitioned by ``partition_cols`` before the
    fan-out, so downstream windows and aggregations on those columns need no further shuffle. The
    joined rows are counted first to size those partitions, so ``facts`` should be materialized.
    A larger lookup is joined on ``key`` with a salt derived from ``partition_cols``.
    """
    if not fits_broadcast(lookup):
        lookup = materialize(lookup)
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
        partitioned = repartition_by_row_count(
            facts, facts.join(lookup, key).count(), *partition_cols
        )
        return _presort(partitioned, partition_cols).join(lookup, key)

    n_partitions = get_shuffle_partitions(facts.sparkSession)
    n_salts = min(n_partitions, MAX_SALTS)
    salted = facts.withColumn(
        "salt", F.pmod(F.xxhash64(*partition_cols), F.lit(n_salts)).cast("int")
    )
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return (
        salted.repartition(n_partitions, key, "salt")
        .join(replicated, [key, "salt"])
        .drop("salt")
    )


def _presort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort within partitions before a fan-out, so that later sorts mostly merge sorted runs."""
    # The optimizer removes a sort directly below a join; a generator in between preserves it.
    return compute_once(df.sortWithinPartitions(*keys), keeps_sort=F.lit(True)).drop(
        "keeps_sort"
    )
