"""Parsers for the two JSON feeds: food search pages and price series responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.casts import safe_integer
from pricelens.functions.payloads import (
    json_elements,
    json_scalar,
    text_fields,
    variant_to_json,
)
from pricelens.operators.frames import compute_once
from pricelens.sources.landing import scan_json_documents

# Maps each raw column name to its JSON key in an observation.
_OBSERVATION_FIELDS = {
    "year": "year",
    "period": "period",
    "period_name": "periodName",
    "value": "value",
    "latest": "latest",
}


def explode_food_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per food, with its full payload and ``position`` on the page."""
    payloads = json_elements("document.foods", "text", "$.foods")
    foods_df = scan_json_documents(pages_df, "foods array<string>").select(
        "source_file", F.posexplode(payloads).alias("position", "raw_json")
    )
    foods_with_id_df = compute_once(
        foods_df, id_text=F.get_json_object("raw_json", "$.fdcId")
    )
    return foods_with_id_df.select(
        "source_file", safe_integer("id_text").alias("fdc_id"), "raw_json", "position"
    )


def flatten_series_observations(responses_df: DataFrame) -> DataFrame:
    """Flatten responses into one row per series observation, keeping the fields as strings."""
    observation_schema = (
        f"{text_fields(_OBSERVATION_FIELDS.values())}, footnotes variant"
    )
    series_schema = f"seriesID string, data array<struct<{observation_schema}>>"
    return (
        scan_json_documents(
            responses_df, f"Results struct<series array<struct<{series_schema}>>>"
        )
        .select("source_file", F.inline("document.Results.series"))
        .select("source_file", json_scalar("seriesID").alias("series_id"), "data")
        .select("source_file", "series_id", F.inline("data"))
        .select(
            "source_file",
            "series_id",
            *(
                json_scalar(key).alias(name)
                for name, key in _OBSERVATION_FIELDS.items()
            ),
            F.coalesce(variant_to_json("footnotes"), F.lit("[]")).alias("footnotes"),
        )
    )
