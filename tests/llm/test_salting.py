"""Test that a hot key with a third of the rows is spread across tasks with AQE disabled."""

import pytest
from pyspark.sql import functions as F

from pricelens.llm import components, licenses, mixing, sharding, simhash
from pricelens.llm.salting import salted_join
from pricelens.operators.ranking import running_totals
from tests.compare import collect_sorted_rows

NUM_ROWS = 6000


@pytest.fixture
def plain_shuffles(configured, no_broadcasts):
    with configured(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    ):
        yield


def largest_task_share(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(
        entry["counts"] for entry in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, plain_shuffles, how):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL ELSE id % 50 END AS key"
    )
    skewed_df = spark.range(300).selectExpr(key_expr, "id DIV 4 AS member")
    lookup_df = spark.range(0, 80, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", "member", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert salted_join(skewed_df.limit(0), lookup_df, "key", "member", how).isEmpty()


@pytest.mark.parametrize(
    "step, node, root",
    [
        (components._large_star, "id", "if(id % 3 = 0, 0, id - 1)"),
        (components._small_star, f"if(id % 3 = 0, {2 * NUM_ROWS}, id + 1)", "id"),
    ],
    ids=["large star", "small star"],
)
def test_high_degree_node_does_not_skew_partitions(
    spark, plain_shuffles, step, node, root
):
    edges_df = spark.range(1, NUM_ROWS).selectExpr(f"{node} AS node", f"{root} AS root")
    assert largest_task_share(step(edges_df)) < 0.2


def test_hot_simhash_bucket_does_not_skew_partitions(spark, plain_shuffles):
    # These fingerprints differ only in every fourth bit, so they all hash to the same three buckets.
    fingerprints_df = spark.range(NUM_ROWS).selectExpr(
        f"xxhash64(id) & {0x1111111111111111} AS fingerprint"
    )
    assert (
        largest_task_share(
            simhash._shard_fingerprints(
                fingerprints_df.distinct(), radius=2, tree_size=256
            )
        )
        < 0.2
    )


def test_large_duplicate_group_does_not_skew_partitions(spark, plain_shuffles):
    docs_df = spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    assert largest_task_share(simhash.near_duplicate_groups(docs_df)) < 0.2


def test_null_keys_in_left_join_do_not_skew_partitions(spark, plain_shuffles):
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )
    joined_df = salted_join(
        skewed_df, spark.range(NUM_ROWS).toDF("key"), "key", "id", "left"
    )
    assert largest_task_share(joined_df) < 0.2 and joined_df.count() == NUM_ROWS


def test_sharding_large_group_does_not_skew_partitions(
    spark, plain_shuffles, monkeypatch
):
    task_shares = []

    def spy_running_totals(df, *args, **kwargs):
        task_shares.append(largest_task_share(df))
        return running_totals(df, *args, **kwargs)

    monkeypatch.setattr(sharding, "running_totals", spy_running_totals)
    docs_df = spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    duplicates_df = sharding.assign_shards(docs_df).filter("text = '0'")
    assert collect_sorted_rows(duplicates_df, "shard", "slot") == [
        (0, slot) for slot in range(NUM_ROWS // 3)
    ]
    assert max(task_shares) < 0.2


def test_large_source_does_not_skew_partitions_without_broadcast(spark, plain_shuffles):
    docs_df = spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, NULL, id)) source"
    )
    schedules_df = docs_df.selectExpr("source", "array(1D) AS weights").distinct()
    _, plan_df = mixing._plan_sampling(
        docs_df, schedules_df, 2.0, max_epochs=2, size=F.lit(1), seed=0
    )
    assert largest_task_share(plan_df) < 0.2
    hot_key_count = NUM_ROWS // 3
    assert (
        collect_sorted_rows(plan_df, "target")
        == [(2.0,)] * (NUM_ROWS - hot_key_count)
        + [(2.0 * hot_key_count,)] * hot_key_count
    )


def test_large_directory_does_not_skew_partitions_without_broadcast(
    spark, plain_shuffles
):
    path_expr = (
        "if(id = 0, 'LICENSE', concat(if(id % 3 = 0, 0, id), '/', id, '.txt')) AS path"
    )
    files_df = spark.range(NUM_ROWS).selectExpr("id AS doc_id", path_expr, "'' AS text")
    scanned_df = licenses.scan_licenses(files_df)
    assert largest_task_share(scanned_df) < 0.2
    assert (
        collect_sorted_rows(scanned_df, "license")
        == [(licenses.UNRECOGNISED,)] * NUM_ROWS
    )
