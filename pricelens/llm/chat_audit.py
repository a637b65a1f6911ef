"""Round-trip checksums for reconciling formatted conversations with their source."""

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricelens.llm.chat import ChatTemplate, masked_text, parse_turns

AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
DIGEST_COLUMNS = {"turns_sha256": "said", "loss_sha256": "trained"}


def audit_formatted(
    formatted_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Return one audit row per conversation in the output of ``format_conversations``.

    Counts and digests are derived only from the formatted text and loss spans. ``turns_sha256``
    hashes role, line feed, text, line feed for each of the ``n_turns`` turns. ``loss_sha256``
    hashes the ``loss_chars`` characters in the loss mask. Partial SHA-256 digests cannot be
    merged, so the segments of a split conversation are hashed incrementally, in order.
    """
    text = F.col("text")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(text, template),
            "trained": masked_text(text, F.col("loss_spans"), template),
        }
    ).select(
        *("conv_id", "is_split", "segment", "trained"),
        F.array_join(lines, "").alias("said"),
        F.size("turns").alias("n_turns"),
        F.length("trained").alias("loss_chars"),
        F.length(text).alias("formatted_chars"),
    )
    unsplit_df = parsed_df.where("NOT is_split").select(
        "conv_id",
        *COUNT_COLUMNS,
        *(F.sha2(column, 256).alias(name) for name, column in DIGEST_COLUMNS.items()),
    )
    return (
        parsed_df.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(_digest_segments, from_arrow_schema(AUDIT_SCHEMA))
        .unionByName(unsplit_df)
    )


def _digest_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, segments in itertools.groupby(rows, lambda row: row["conv_id"]):
        counts, digests = dict.fromkeys(COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in DIGEST_COLUMNS
        }
        for segment in segments:
            counts = {name: count + segment[name] for name, count in counts.items()}
            for name, column in DIGEST_COLUMNS.items():
                digests[name].update(segment[column].encode())
        audit_row = {
            "conv_id": conv_id,
            **counts,
            **{n: d.hexdigest() for n, d in digests.items()},
        }
        yield pa.RecordBatch.from_pylist([audit_row], AUDIT_SCHEMA)
