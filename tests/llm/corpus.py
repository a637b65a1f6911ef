"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words: int = 80, syllables=SYLLABLES) -> str:
    """Generate seeded random text with one sentence of up to ten words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def make_documents(spark: SparkSession, texts) -> DataFrame:
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", ""),
    (3, " \t\r\n\x0b\x0c", "en", "web"),
    (4, "\x00 \x85\xa0\u2028 \N{BREAD} İß", "de", "web"),
    (5, generate_text("repeated row"), "en", "web"),
    (5, generate_text("repeated row"), "en", "web"),
    (5, generate_text("repeated id"), "de", "books"),
    (None, generate_text("no id"), "en", None),
    (None, generate_text("no id either"), None, "web"),
    (-6, generate_text("very long", 150_000), "en", "books"),
    (7, "x" * 300_000, "en", "web"),
]

# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "offset",
    "range",
    "root",
    "label",
    "weights",
    "group",
    "words",
    "a.b",
)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents covering nulls, duplicates, empty and very long texts, and extra columns."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS).selectExpr(
        "*", *extra_columns, "map('k', 1) AS tags"
    )


def extra_columns_preserved(df: DataFrame) -> bool:
    """Return whether the extra columns from ``make_edge_case_documents`` are unchanged."""
    extra_values = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    return extra_values == [("extra",) * len(CONFLICTING_COLUMNS)]
