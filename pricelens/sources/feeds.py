"""Definitions of the three source feeds and their target raw tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from pricelens.sources.documents import explode_food_pages, flatten_series_observations
from pricelens.sources.landing import (
    document_faults,
    list_files,
    read_files,
    add_load_timestamp,
)
from pricelens.sources.workbooks import workbook_faults, worksheet_records
from pricelens.tables import RAW_NUTRITION, RAW_PRICES_BLS, RAW_PRICES_FMAP, Table


@dataclass(frozen=True)
class Feed:
    """A source whose files arrive in the ``name`` subdirectory of a landing directory.

    Each fetch of a ``restated`` feed is a full snapshot that supersedes the previous one.
    ``faults`` returns the files that ``parse`` would fail on, each with a ``reason``.
    """

    name: str
    suffix: str
    table: Table
    parse: Callable[[DataFrame], DataFrame]
    restated: bool
    faults: Callable[[DataFrame], DataFrame] = document_faults

    @property
    def pattern(self) -> str:
        return f"*{self.suffix}"

    def folder(self, landing: str) -> str:
        return f"{landing.rstrip('/')}/{self.name}"

    def listing(self, spark: SparkSession, landing: str) -> DataFrame:
        """List the feed's landing files, filtering only by suffix."""
        return list_files(spark, self.folder(landing), self.pattern)

    def files(self, spark: SparkSession, landing: str) -> DataFrame:
        """Read the feed's landing files, including their content."""
        return read_files(self.listing(spark, landing))

    def raw_rows(self, files_df: DataFrame, loaded_at: datetime | Column) -> DataFrame:
        """Parse files into rows for the raw table. A malformed file fails the job."""
        return add_load_timestamp(self.parse(files_df), loaded_at).select(
            *self.table.columns
        )


FOOD_PAGES = Feed(
    "nutrition", ".json", RAW_NUTRITION, explode_food_pages, restated=True
)
SERIES_RESPONSES = Feed(
    "bls", ".json", RAW_PRICES_BLS, flatten_series_observations, restated=True
)
PRICE_WORKBOOKS = Feed(
    "fmap",
    ".xlsx",
    RAW_PRICES_FMAP,
    worksheet_records,
    restated=False,
    faults=workbook_faults,
)

FEEDS = (FOOD_PAGES, SERIES_RESPONSES, PRICE_WORKBOOKS)
