"""Queries that run the corpus operators on a directory's ``documents`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.classifier import score_quality, train_quality_model
from pricelens.llm.columns import word_count
from pricelens.llm.decontamination import flag_contamination
from pricelens.llm.language import identify_language, train_language_model
from pricelens.llm.mixing import assign_schedules_round_robin, plan_mix
from pricelens.llm.pii import DETECTORS, find_personal_data
from pricelens.llm.repetition import assess_quality
from pricelens.llm.sharding import assign_shards, record_bytes
from pricelens.llm.simhash import near_duplicate_groups
from pricelens.runtime import materialize

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    return flag_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the default curriculum samples per document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sort_keys = (F.asc_nulls_last("position"), "doc_id")
    return (
        plan_mix(doc_sizes, assign_schedules_round_robin(doc_sizes), size=F.col("size"))
        .select(
            *("doc_id", "size", "source_size", "target", "taken", "source"),
            F.array_min("positions").alias("position"),
            F.array_max("positions").alias("last_position"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repetition metrics and quality rule results for each document."""
    return assess_quality(_read_texts(spark, data_dir)).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (20%) from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out))
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    return identify_language(texts, model).drop("text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII as comma-separated ``kind:start:end`` entries in ``spans``.

    The per-kind counts and ``base_sha256`` cover only unobfuscated PII; ``n_disguised`` counts
    the obfuscated spans.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    all_spans = F.col("pii_spans")
    plain_spans = F.filter(all_spans, lambda span: ~span.disguised)
    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in DETECTORS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
        (F.size(all_spans) - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash in hexadecimal, and the smallest id among its near duplicates."""
    hex_hash = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", hex_hash
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Identical texts share a shard.

    ``law`` records the balancing strategy, which is by bytes. Adding a shard to this layout
    requires a full reassignment, so ``grown_shard`` is always null.
    """
    records = materialize(
        _read_texts(spark, data_dir).select(
            "doc_id",
            record_bytes().alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.xxhash64("text").alias("text_hash"),
        )
    )
    return assign_shards(records, group="text_hash", size=F.col("size")).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without labels."""
    docs = _read_texts(spark, data_dir)
    return score_quality(docs, train_quality_model(docs)).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
