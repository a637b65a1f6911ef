"""Tables that are updated incrementally after each micro-batch of raw rows.

Revisions are resolved by load time and file name, never by arrival order, so late and out-of-order
rows are accepted; there is no watermark. State is stored in warehouse tables. Each batch recomputes
only the affected series, nutrient groups or region-months, and writes only the changed rows.
Applying a batch is idempotent, even after a partial failure.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens import tables
from pricelens.functions.arithmetic import percent_change
from pricelens.operators.frames import fingerprint, drop_null_rows, union_all
from pricelens.operators.joins import filter_by_keys, distinct_keys
from pricelens.operators.latest import keep_latest
from pricelens.plans import audits, marts, staging
from pricelens.plans.changes import differs
from pricelens.plans.serving import YEAR_LAG
from pricelens.runtime import materialize, temporary_scratch
from pricelens.sources.landing import read_parquet_stream
from pricelens.sources.update import Update, fits_patch
from pricelens.sources.warehouse import Warehouse
from pricelens.streaming.triggers import start_stream, get_stream_id
from pricelens.tables import Table

_BATCH_BYTES = 256 * 1024**3


class CheckpointMismatchError(RuntimeError):
    """The stored counts come from a different checkpoint, so batch IDs are not comparable."""


class LiveTable(ABC):
    """Incrementally maintains ``table`` from a stream of ``source`` rows."""

    source: Table
    table: Table

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def follow(self, source_dir: str, every: str | None = None) -> StreamingQuery:
        """Start streaming raw Parquet files from a directory, resuming from the checkpoint."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(self.warehouse.spark):
                self.apply(batch_df, batch_id)

        stream_df = read_parquet_stream(
            self.warehouse.spark, source_dir, self.source.ddl, _BATCH_BYTES
        )
        return start_stream(
            stream_df.writeStream.foreachBatch(process_batch),
            self.warehouse,
            self.table,
            every,
        )

    def read(self) -> DataFrame:
        return self.warehouse.read_or_empty(self.table)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of raw rows into the table."""


class LiveSeriesInflation(LiveTable):
    """Maintains each series' latest price and its month-over-month and year-over-year change.

    A month's price is never deleted, so a month that falls outside a series' latest thirteen
    cannot affect future results. State is therefore limited to thirteen months per series.
    """

    source = tables.RAW_PRICES_BLS
    table = tables.LIVE_SERIES_INFLATION

    def __init__(self, warehouse: Warehouse, items_df: DataFrame):
        super().__init__(warehouse)
        self._items = items_df

    def read(self) -> DataFrame:
        return super().read().drop("recent_months")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_series_df = distinct_keys(batch_df, "series_id")
        with Update(self.warehouse) as update:
            existing_df = filter_by_keys(update.read(self.table), affected_series_df)
            update.restate(
                self.table, existing_df, self._advance(existing_df, batch_df)
            )

    def _advance(self, existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        keys = ("series_id", "month_date")
        version_columns = staging.OBSERVATION_VERSION_COLUMNS
        incoming_df = drop_null_rows(
            staging.retail_price_versions(batch_df), *keys
        ).select(*keys, *version_columns)
        combined_df = existing_df.select(
            "series_id", F.inline("recent_months")
        ).unionByName(incoming_df)
        months_desc = F.sort_array(
            F.collect_list(F.struct("month_date", *version_columns)), asc=False
        )
        series_df = (
            keep_latest(combined_df, keys, version_columns)
            .groupBy("series_id")
            .agg(F.slice(months_desc, 1, YEAR_LAG + 1).alias("recent_months"))
        )
        prices = F.col("recent_months.price_usd").cast("array<double>")
        return staging.join_series_labels(series_df, self._items).withColumns(
            {
                "month_date": F.col("recent_months.month_date")[0],
                "price_usd": prices[0],
                "mom_pct": percent_change(prices[0], F.get(prices, 1)),
                "yoy_pct": percent_change(prices[0], F.get(prices, YEAR_LAG)),
            }
        )


class LiveNutrientProfile(LiveTable):
    """Maintains the exact median nutrient amounts for each category.

    A food record is parsed once, when it becomes the latest version, and its amounts are stored.
    A median is recomputed only when one of its amounts is inserted, updated or deleted.
    """

    source = tables.RAW_NUTRITION
    table = tables.LIVE_NUTRIENT_PROFILE

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        amounts_table = tables.FOOD_AMOUNTS
        with Update(self.warehouse) as update:
            upserted_df = _upsert_latest_records(
                update, tables.LATEST_FOODS, batch_df, staging.FOOD_VERSION_COLUMNS
            )
            existing_df = filter_by_keys(
                update.read(amounts_table), distinct_keys(upserted_df, "fdc_id")
            )
            parsed_df = marts.food_nutrient_values(staging.clean_foods(upserted_df))
            affected_groups_df = distinct_keys(
                update.restate(amounts_table, existing_df, parsed_df), *self.table.key
            )
            histogram_df = marts.amount_histogram(
                filter_by_keys(update.read(amounts_table), affected_groups_df)
            )
            medians_df = marts.compute_category_medians(histogram_df)
            update.restate(
                self.table,
                filter_by_keys(update.read(self.table), affected_groups_df),
                medians_df,
            )


class LiveNutritionPerDollar(LiveTable):
    """Maintains nutrients-per-dollar rankings for a given crosswalk and nutrient profile.

    A new price re-ranks all categories in its region and month. A full recompute runs on the
    first batch after a restart with a different crosswalk or profile, and on any batch that
    affects too many rows for a patch.
    """

    source = tables.RAW_PRICES_FMAP
    table = tables.LIVE_NUTRITION_PER_DOLLAR

    def __init__(
        self, warehouse: Warehouse, crosswalk_df: DataFrame, profile_df: DataFrame
    ):
        super().__init__(warehouse)
        self._crosswalk = materialize(crosswalk_df)
        self._profile = materialize(
            marts.filter_mapped_categories(profile_df, crosswalk_df)
        )
        self._basis = fingerprint(
            union_all([marts.select_crosswalk_pairs(crosswalk_df), self._profile])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        warehouse = self.warehouse
        prices_table = tables.LATEST_AREA_PRICES
        if warehouse.note(self.table) != self._basis:
            warehouse.replace(
                self.table,
                self._rank(warehouse.read_or_empty(prices_table)),
                self._basis,
            )
        incoming_df = materialize(
            prices_table.conform(staging.area_price_versions(batch_df))
        )
        with Update(warehouse) as update:
            upserted_df = _upsert_latest_records(
                update, prices_table, incoming_df, staging.WORKSHEET_VERSION_COLUMNS
            )
            price_changes_df = upserted_df.filter(differs("mean_unit_value"))
            mapped_df = marts.apply_crosswalk(price_changes_df, self._crosswalk)
            region_months_df = distinct_keys(mapped_df, *tables.REGION_MONTH_KEY)
            ranked_df = self._rank(
                filter_by_keys(update.read(prices_table), region_months_df)
            )
            if fits_patch(ranked_df.count()):
                update.restate(
                    self.table,
                    filter_by_keys(update.read(self.table), region_months_df),
                    ranked_df,
                )
            else:
                update.replace(self.table, self._rank(update.read(prices_table)))

    def _rank(self, prices_df: DataFrame) -> DataFrame:
        return marts.compute_nutrients_per_dollar(
            prices_df, self._crosswalk, self._profile
        )


class LiveLoadMonitor(LiveTable):
    """Maintains counts of raw observations and each type of data quality issue per load date.

    Unlike an upsert, incrementing counts is not idempotent. The stream ID and last batch ID are
    therefore committed with the totals, and a batch that was already counted is skipped. A
    stream with a different checkpoint fails, since it would miss or double-count rows.
    """

    source = tables.RAW_PRICES_BLS
    table = tables.LIVE_LOAD_COUNTS

    def __init__(self, warehouse: Warehouse, items_df: DataFrame):
        super().__init__(warehouse)
        self._items = items_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table
        stream_id = get_stream_id(self.warehouse, self.table)
        if note := self.warehouse.note(table):
            last_stream_id, last_batch_id = json.loads(note)
            if last_stream_id != stream_id or last_batch_id > batch_id:
                raise CheckpointMismatchError(
                    f"{table.name} was counted from other saved progress"
                )
            if last_batch_id == batch_id:
                return
        counts_df = self.read().unionByName(
            audits.count_load_issues(batch_df, self._items)
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in table.columns if name not in table.key
        )
        totals_df = counts_df.groupBy(*table.key).agg(*sum_exprs)
        self.warehouse.replace(table, totals_df, json.dumps([stream_id, batch_id]))


def _upsert_latest_records(
    update: Update, table: Table, df: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    """Upsert the latest version of each key and return the inserted or updated rows."""
    existing_df = filter_by_keys(update.read(table), distinct_keys(df, *table.key))
    latest_df = keep_latest(existing_df.unionByName(df), table.key, version_columns)
    return update.restate(table, existing_df, latest_df)
