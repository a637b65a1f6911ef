"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` tables. Stages preserve all input columns, regardless of name,
and return an empty DataFrame for empty input. To run the full pipeline and write the shards:

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--work WORK_FOLDER]
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontamination import drop_contaminated
from pricelens.llm.mixing import assign_schedules_round_robin, mix_sources
from pricelens.llm.queries import read_table
from pricelens.llm.repetition import filter_by_quality
from pricelens.llm.sharding import assign_shards, write_shards
from pricelens.llm.simhash import drop_near_duplicates
from pricelens.runtime import new_scratch_dir, temporary_scratch
from pricelens.session import get_session
from pricelens.sources.storage import StoragePath


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and symbol-heavy texts, including null and empty ones."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Identical rows also count as duplicates, and texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice according to the curriculum, in training order.

    A null source is treated as its own source. Texts with no words are never sampled.
    """
    return mix_sources(docs, assign_schedules_round_robin(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns. Identical texts share a shard.

    Slots follow the storage order, which preserves the curriculum within each shard; rows that
    are not file-backed are ordered by id. Null texts and duplicate rows also get slots.
    """
    return assign_shards(docs, order=_stored_sort_order(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Checkpoints go to the shared ``work_dir``, or to a new scratch directory by default. A stage's
    intermediate tables are removed when it ends. Reusing the ``work_dir`` of an interrupted run
    resumes after the last completed stage, so the input must not change between runs.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = _init_work_dir(
        spark, work_dir or new_scratch_dir(spark, "corpus"), sf_dir
    )
    for name, stage in STAGES:
        done_marker = checkpoint_dir / f"{name}.done"
        if not done_marker.exists():
            attempt_id = f"{name}-{uuid.uuid4().hex}"
            with temporary_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    str(checkpoint_dir / attempt_id)
                )
            done_marker.write_text(attempt_id)
        docs = spark.read.parquet(str(checkpoint_dir / done_marker.read_text()))
    return docs


def _init_work_dir(spark: SparkSession, work_dir: str, sf_dir: str) -> StoragePath:
    """Record or validate the input path, so a run never resumes another corpus's checkpoints."""
    work_path = StoragePath(spark, work_dir)
    input_dir = sf_dir.rstrip("/")
    input_marker = work_path / "input"
    if not input_marker.exists():
        input_marker.write_text(input_dir)
    elif input_marker.read_text() != input_dir:
        raise ValueError(
            f"{work_dir} holds a run over {input_marker.read_text()}, not over {input_dir}"
        )
    return work_path


def _stored_sort_order(docs: DataFrame) -> list[Column]:
    try:
        metadata = docs.metadataColumn("_metadata")
        # Sort by name length first, because part numbers gain a digit at 100,000.
        sort_cols = [
            F.length(metadata["file_name"]),
            metadata["file_name"],
            metadata["row_index"],
        ]
        docs.select(*sort_cols)
    except AnalysisException:
        return [F.col("doc_id")]
    return sort_cols


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--work", help="shared folder that keeps finished stages for a restart"
    )
    args = parser.parse_args(argv)
    spark = get_session()
    if StoragePath(spark, args.output).exists():
        parser.error(f"{args.output} already exists")
    with temporary_scratch(spark):
        write_shards(run(spark, args.data, args.work), args.output)


if __name__ == "__main__":
    main()
