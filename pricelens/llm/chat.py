"""Format conversations as training texts with loss masks, using only native Spark expressions."""

import itertools
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import as_lookup, null_safe_join
from pricelens.operators.ranking import running_totals

SEGMENT_CHARS = 4_000_000
SEGMENT_TURNS = 4_000


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a message: ``opening`` role ``role_end`` text ``closing``.

    Consecutive turns with the same role form one message, their texts joined by ``continuation``.
    ``reserved`` lists the tokenizer's other special tokens, which must not appear unescaped.
    """

    opening: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    continuation: str = "<|im_more|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(
            len(token) < 2 or "\\" in token for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string has at least two characters, and no backslash"
            )
        has_nested = any(
            inner in outer for inner, outer in itertools.permutations(self.markers, 2)
        )
        suffixes = tuple(
            marker[i:] for marker in self.markers for i in range(1, len(marker))
        )
        if has_nested or any(marker.startswith(suffixes) for marker in self.markers):
            raise ValueError("markers must not overlap, or a text could complete one")

    @property
    def markers(self) -> tuple[str, ...]:
        return self.opening, self.role_end, self.continuation, self.closing

    def escape(self, text: Column) -> Column:
        """Double each backslash, and insert one after the first character of each special token."""
        tokens = (*self.markers, *self.reserved)
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in tokens
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    segment_chars: int = SEGMENT_CHARS,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows as one text per conversation.

    Each output row has ``conv_id``, ``n_messages``, the formatted ``text`` and ``loss_spans``: the
    ``start`` and exclusive ``end`` code point offsets of each text from a trained role. Oversized
    conversations are flagged ``is_split`` and split into rows with ascending ``segment`` numbers,
    each with at most ``segment_turns`` turns and ``segment_chars`` characters plus one turn. Turns
    are never truncated or dropped.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Null roles and texts are
    treated as empty, duplicate rows are kept, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Empty input returns an empty result.
    """
    template = template or ChatTemplate()
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return (
        _assign_segments(
            turns_df.select("conv_id", turn.alias("turn")), segment_chars, segment_turns
        )
        .groupBy("conv_id", "is_split", "segment")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn("messages", _merge_adjacent_turns(F.col("turns")))
        .withColumn("pieces", _render_turns(F.col("messages"), template))
        .select(
            "conv_id",
            "is_split",
            "segment",
            F.size("messages").alias("n_messages"),
            _concat_rendered(
                F.col("pieces"), lambda p: F.concat(p.before, p.text, p.after)
            ).alias("text"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(text: Column, template: ChatTemplate | None = None) -> Column:
    """Parse a formatted text back into its original array of (``role``, ``text``) structs."""
    template = template or ChatTemplate()

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, template.role_end, 1)
        role = template.unescape(F.substring_index(header, template.opening, -1)).alias(
            "role"
        )
        body = F.substring_index(message, template.role_end, -1)
        return F.transform(
            F.split(body, re.escape(template.continuation)),
            lambda turn_text: F.struct(
                role, template.unescape(turn_text).alias("text")
            ),
        )

    messages = F.array_remove(F.split(text, re.escape(template.closing)), "")
    return F.flatten(F.transform(messages, parse_message))


def masked_text(
    text: Column, spans: Column, template: ChatTemplate | None = None
) -> Column:
    """Return the text covered by the loss spans, concatenated and unescaped."""
    masked = _concat_rendered(
        spans, lambda span: text.substr(span.start + 1, span.end - span.start)
    )
    return (template or ChatTemplate()).unescape(masked)


def _assign_segments(
    turns_df: DataFrame, segment_chars: int, segment_turns: int
) -> DataFrame:
    """Add ``segment`` and ``is_split``. Only oversized conversations need a running total."""
    min_turn_chars = -(-segment_chars // segment_turns)
    turn_chars = F.length("turn.role").cast("long") + F.length("turn.text")
    sized_df = turns_df.withColumn(
        "chars", F.greatest(turn_chars, F.lit(min_turn_chars))
    )
    totals_df = sized_df.groupBy("conv_id").agg(F.sum("chars").alias("total"))
    oversized_ids_df = as_lookup(
        totals_df.filter(F.col("total") > segment_chars).select("conv_id")
    )

    unsplit_df = null_safe_join(turns_df, oversized_ids_df, ["conv_id"], "left_anti")
    oversized_df = null_safe_join(sized_df, oversized_ids_df, ["conv_id"], "left_semi")
    split_df = running_totals(
        oversized_df, ["turn"], ["conv_id"], offset="chars"
    ).selectExpr(
        "conv_id", "turn", "true AS is_split", f"offset DIV {segment_chars} AS segment"
    )
    return unsplit_df.selectExpr("*", "false AS is_split", "0L AS segment").unionByName(
        split_df
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns into (role, texts) messages. Turns must be sorted."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        is_same_role = last_message.role.eqNullSafe(turn.role)
        texts = F.when(is_same_role, F.array_append(last_message.texts, turn.text))
        texts = texts.otherwise(F.array(turn.text))
        completed = F.slice(messages, 1, F.size(messages) - is_same_role.cast("int"))
        return F.array_append(
            completed, F.struct(turn.role.alias("role"), texts.alias("texts"))
        )

    initial = F.array().cast("array<struct<role string, texts array<string>>>")
    return F.aggregate(turns, initial, merge_turn)


def _render_turns(messages: Column, template: ChatTemplate) -> Column:
    """Render each turn as its escaped ``text`` and the markup ``before`` and ``after`` it."""

    def render_message(message: Column) -> Column:
        role = template.escape(message.role)
        header = F.concat(F.lit(template.opening), role, F.lit(template.role_end))
        last_idx = F.size(message.texts) - 1
        return F.transform(
            message.texts,
            lambda text, i: F.struct(
                F.when(i == 0, header).otherwise(template.continuation).alias("before"),
                template.escape(text).alias("text"),
                F.when(i == last_idx, template.closing).otherwise("").alias("after"),
                message.role.isin(list(template.trained_roles)).alias("trained"),
            ),
        )

    return F.flatten(F.transform(messages, render_message))


def _loss_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.written + F.length(turn.before)
        end = start + F.length(turn.text)
        updated_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + F.length(turn.after)).alias("written"),
            F.when(turn.trained, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    acc_type = "struct<written int, spans array<struct<start int, end int>>>"
    return F.aggregate(
        rendered_turns, F.struct(F.lit(0), F.array()).cast(acc_type), accumulate_spans
    ).spans


def _concat_rendered(elements: Column, render: Callable[[Column], Column]) -> Column:
    return F.array_join(F.transform(elements, render), "")
