"""Test text chunking and joining operator results back to documents."""

import pyarrow as pa
import pytest

from pricelens.llm import queries
from pricelens.llm.columns import CHUNK_BYTES, CHUNK_TEXTS, chunks
from pricelens.llm.mixing import assign_schedules_round_robin, plan_mix
from pricelens.llm.sharding import assign_shards
from pricelens.llm.simhash import drop_near_duplicates


def test_chunks_respect_size_limits_without_splitting_texts():
    sizes = [0] * 600 + [3 * CHUNK_BYTES, 1, CHUNK_BYTES, 7] + [CHUNK_BYTES // 3] * 9
    text_chunks = [
        chunk.to_pylist() for chunk in chunks(pa.array(["x" * size for size in sizes]))
    ]
    assert [len(text) for chunk in text_chunks for text in chunk] == sizes
    assert all(0 < len(chunk) <= CHUNK_TEXTS for chunk in text_chunks)
    assert all(len("".join(chunk[1:])) < CHUNK_BYTES for chunk in text_chunks)


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        assign_shards,
        lambda df: plan_mix(df, assign_schedules_round_robin(df)),
    ],
    ids=["near duplicates", "shards", "mix"],
)
def test_text_column_is_shuffled_once(spark, data_dir, configured, operator):
    def count_text_shuffles(node):
        is_text_shuffle = node.nodeName() == "Exchange" and "text" in list(
            node.schema().fieldNames()
        )
        children = node.children()
        return is_text_shuffle + sum(
            count_text_shuffles(children.apply(i)) for i in range(children.size())
        )

    result_df = operator(queries.read_table(spark, data_dir, "documents"))
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(static_plan_conf):
        assert count_text_shuffles(result_df._jdf.queryExecution().executedPlan()) == 1
