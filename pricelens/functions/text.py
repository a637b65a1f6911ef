"""Cleaning and formatting of labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_whitespace(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` strips only spaces."""
    return F.regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def blank_to_null(text: Column) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def normalize_label(text: Column) -> Column:
    """Normalize a label for use as a key: trim, lowercase and collapse ASCII whitespace."""
    return F.regexp_replace(F.lower(trim_whitespace(text)), r"[ \t\n\f\r]+", " ")


def sentinels_to_null(text: Column, sentinels: Sequence[str]) -> Column:
    """Replace missing-value sentinels with null."""
    return F.when(~text.isin(*sentinels), text)


def word_stems(text: Column) -> Column:
    """Return the distinct lowercase words, with English plurals stemmed (Harman, 1991)."""
    stemmed = F.regexp_replace(F.lower(text), r"(?<=\p{L}[^ae\P{L}])ies\b", "y")
    stemmed = F.regexp_replace(stemmed, r"(?<=\p{L}{2}[^us\P{L}])s\b", "")
    return F.array_distinct(F.regexp_extract_all(stemmed, F.lit(r"[\p{L}\p{M}]+"), 0))


def nutrient_label(name: Column, number: Column, unit: Column) -> Column:
    """A label such as ``Protein (G) / $``. The number stands in for a missing name."""
    return F.concat(F.coalesce(name, number), F.lit(" ("), unit, F.lit(") / $"))
