"""Size-balanced sharding that co-locates groups, using longest-processing-time (LPT) scheduling."""

import heapq
import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import attach
from pricelens.llm.salting import salted_join
from pricelens.operators.ranking import running_totals
from pricelens.runtime import materialize

DEFAULT_NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
GROUPS_PER_SHARD = 1024
# Upper bound on the average number of groups per bin at each intermediate scheduling level.
FAN_IN = 64


def record_bytes() -> Column:
    """Return a document's serialized size in bytes: its UTF-8 text plus a length field."""
    return (
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def assign_shards(
    docs: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    group: Column | str = "text",
    size: Column | None = None,
    order: Sequence[Column | str] = ("doc_id",),
    groups_per_shard: int = GROUPS_PER_SHARD,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Rows with the same ``group`` share a shard, and shards are balanced by total ``size`` (default
    ``record_bytes``) as evenly as the groups allow. Slots are sorted by ``order``, nulls first,
    with a row hash as the tiebreaker. Skewed groups are spread across tasks by a salted join and
    range-partitioned numbering. The result does not depend on the input partitioning.

    Null texts form one group, and only their length field counts toward size. Duplicate rows each
    get a slot. A group larger than the average shard size gets its own shard. With fewer groups
    than shards, the last shards stay empty. Empty input gives an empty result.
    """
    if shards < 1 or groups_per_shard < FAN_IN:
        raise ValueError(
            f"shards must be positive, and groups_per_shard at least {FAN_IN}"
        )
    size = record_bytes() if size is None else F.greatest(size.cast("long"), F.lit(0))
    # A hash collision merges two groups, which is safe because neither is split across shards.
    key = F.struct(F.struct(*order).alias("place"), F.xxhash64(group).alias("group"))
    key_stats = materialize(
        docs.select(key.alias("key"), size.alias("size"))
        .groupBy("key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("records"))
    ).withColumn("group", F.col("key.group"))

    group_sizes = key_stats.groupBy("group").agg(F.sum("size").alias("size"))
    group_shards = assign_groups_to_shards(
        group_sizes, shards, shards * groups_per_shard
    )
    key_shards = salted_join(key_stats, group_shards, "group", spread_by="key")
    slots = running_totals(
        key_shards.select("key", "shard", "records"), ["key"], ["shard"], slot="records"
    )
    return attach(
        docs,
        key,
        slots,
        lambda row, offset: {"shard": row["shard"], "slot": row["slot"] + offset},
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write a new Parquet directory partitioned by shard, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def assign_groups_to_shards(
    groups: DataFrame, shards: int, bucket_size: int
) -> DataFrame:
    """Assign each group to the least-loaded shard, largest group first.

    Takes (``group``, ``size``) rows and returns (``group``, ``shard``) rows.

    Heap-based scheduling is sequential, so each task handles up to about ``bucket_size`` groups.
    Larger inputs are hash-partitioned into buckets (the ``lane`` column). Each bucket is packed
    into balanced bins by the same rule, and the bins are scheduled recursively; a large group gets
    its own bin. The largest and smallest shards differ by at most one group or bin, about
    1 / ``bucket_size`` of the corpus.
    """
    groups = materialize(groups)
    n_buckets = max(1, math.ceil(groups.count() / bucket_size))
    n_bins = shards if n_buckets == 1 else bucket_size // min(n_buckets, FAN_IN)

    def pack_bins(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("size", "descending"), ("group", "ascending")])
        start = bucket["lane"][0].as_py() * n_bins
        bin_ids = assign_least_loaded(
            bucket["size"].to_pylist(), range(start, start + n_bins)
        )
        return bucket.select(["group", "size"]).append_column(
            "bin", pa.array(bin_ids, pa.int64())
        )

    bucketed = groups.withColumn("lane", F.pmod(F.xxhash64("group"), F.lit(n_buckets)))
    group_bins = materialize(
        bucketed.groupBy("lane").applyInArrow(
            pack_bins, "group long, size long, bin long"
        )
    )
    if n_buckets == 1:
        return group_bins.select("group", F.col("bin").cast("int").alias("shard"))
    bins = group_bins.groupBy(F.col("bin").alias("group")).agg(
        F.sum("size").alias("size")
    )
    bin_shards = assign_groups_to_shards(bins, shards, bucket_size).withColumnRenamed(
        "group", "bin"
    )
    return group_bins.join(bin_shards, "bin").select("group", "shard")


def assign_least_loaded(sizes: Iterable[int], bins: range) -> list[int]:
    """Greedily assign each size to the least-loaded bin, breaking ties by lowest bin id."""
    heap = [(0, bin_id) for bin_id in bins]
    assignments = []
    for size in sizes:
        load, bin_id = heap[0]
        heapq.heapreplace(heap, (load + size, bin_id))
        assignments.append(bin_id)
    return assignments
