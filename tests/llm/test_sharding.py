"""Test shard assignment against a single-process reference scheduler."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pricelens.llm import queries
from pricelens.llm.sharding import assign_shards, write_shards
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_documents, extra_columns_preserved


def get_validated_shard_sizes(rows, group_key_fn, size_fn):
    """Return sorted shard sizes after asserting that slots are contiguous and no group spans shards."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    shard_sizes = defaultdict(int)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[group_key_fn(row)].add(row.shard)
        shard_sizes[row.shard] += size_fn(row)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sorted(shard_sizes.values())


def test_manifest_query_matches_greedy_largest_first_scheduling(spark, data_dir, given):
    texts = {doc.doc_id: doc.text.encode() for doc in given}
    group_sizes = defaultdict(int)
    shard_sizes = [0] * 24
    for text in texts.values():
        group_sizes[text] += len(text) + 8
    for size in sorted(group_sizes.values(), reverse=True):
        shard_sizes[shard_sizes.index(min(shard_sizes))] += size

    rows = queries.shard_manifest(spark, data_dir).collect()
    assert get_validated_shard_sizes(
        rows, lambda row: texts[row.doc_id], lambda row: row.size
    ) == sorted(shard_sizes)
    assert sorted((*row[:4], row.grown_shard) for row in rows) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]


def test_isolates_hot_group_and_balances_remaining_shards(spark, many_tasks):
    skewed_df = spark.range(45_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 = 1 THEN id % 7 ELSE id END AS family",
        "10 + id * 7919 % 90 AS size",
    )

    def assign(df):
        return assign_shards(df, 6, "family", F.col("size"), groups_per_shard=64)

    assignments = assign(skewed_df).orderBy("doc_id").collect()
    *other_sizes, hot_shard_size = get_validated_shard_sizes(
        assignments, lambda row: row.family, lambda row: row.size
    )
    assert hot_shard_size == sum(row.size for row in assignments if row.family == 0)
    assert len(other_sizes) == 5 and other_sizes[-1] < 1.03 * other_sizes[0]
    assert assign(skewed_df.repartition(7)).orderBy("doc_id").collect() == assignments


def test_writes_shards_in_slot_order(spark, many_tasks, tmp_path):
    docs_df = make_documents(spark, ["x" * (n % 40) for n in range(200)])
    write_shards(
        assign_shards(docs_df, 3, order=[-F.col("doc_id")]), str(tmp_path / "shards")
    )
    ids_by_shard = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        ids_by_shard.append([row["doc_id"] for row in rows])
        assert ids_by_shard[-1] == sorted(ids_by_shard[-1], reverse=True)
    assert sorted(sum(ids_by_shard, [])) == list(range(200))


def test_handles_edge_cases_and_empty_input(odd, empty):
    sharded_df = assign_shards(odd.withColumn("shard", F.lit("stale")))
    shard_sizes = get_validated_shard_sizes(
        sharded_df.collect(), lambda row: row.text, lambda row: 1
    )
    assert shard_sizes == [1] * 9 + [2] and extra_columns_preserved(sharded_df)
    assert collect_sorted_rows(sharded_df.filter("doc_id = -6"), "shard", "slot") == [
        (0, 0)
    ]
    assert assign_shards(empty).isEmpty()
