"""Access to a data directory with one ``<name>.parquet`` per raw table, lookup and file archive."""

import uuid
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from pricelens import tables
from pricelens.plans import marts, staging
from pricelens.plans.serving import Nutrient
from pricelens.runtime import run_concurrently, materialize_all, new_scratch_dir
from pricelens.sources.archive import restore_files
from pricelens.sources.feeds import FOOD_PAGES, PRICE_WORKBOOKS, SERIES_RESPONSES, Feed
from pricelens.sources.warehouse import Warehouse
from pricelens.tables import Table

# Queries use this fixed timestamp for loads and forecasts so that results are reproducible.
RUN_TIME = datetime(2025, 7, 15, tzinfo=UTC)

FEED_ARCHIVES = {
    FOOD_PAGES: "food_pages",
    SERIES_RESPONSES: "series_responses",
    PRICE_WORKBOOKS: "price_workbooks",
}
LOOKUP_ARCHIVE = "lookup_files"


class Dataset:
    """Expose a data directory's tables and derived models as DataFrames without publishing them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir.rstrip("/")

    def location(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def table(self, table: Table) -> DataFrame:
        return table.scan(self.spark, self.location(table.name))

    def archive(self, feed: Feed) -> DataFrame:
        return self._archive(FEED_ARCHIVES[feed])

    def restore_landing(self, *feeds: Feed) -> str:
        """Restore the feeds' archived files to a new landing directory and return its path."""
        landing_dir = new_scratch_dir(self.spark, "landing")
        restore_tasks = [
            partial(restore_files, self.archive(f), f.folder(landing_dir))
            for f in feeds
        ]
        run_concurrently(self.spark, restore_tasks)
        return landing_dir

    def restore_lookups(self) -> str:
        """Restore the archived CSV lookups to a new directory and return its path."""
        lookup_dir = new_scratch_dir(self.spark, "lookups")
        restore_files(self._archive(LOOKUP_ARCHIVE), lookup_dir)
        return lookup_dir

    def warehouse(self, *seed_tables: Table) -> Warehouse:
        """Create a scratch warehouse with ``seed_tables`` attached from the data directory."""
        root = new_scratch_dir(self.spark, "warehouse")
        warehouse = Warehouse(self.spark, root, f"scratch_{uuid.uuid4().hex[:12]}")
        for table in seed_tables:
            warehouse.attach(table, self.location(table.name))
        return warehouse

    def published(self, table: Table, df: DataFrame) -> DataFrame:
        """Publish ``df`` to a new scratch warehouse and read it back through the catalog."""
        warehouse = self.warehouse()
        warehouse.replace(table, df)
        return self.spark.table(warehouse.catalog_name(table))

    def model(self, name: str) -> DataFrame:
        """Return a lookup, staging model or analytics model by name."""
        return getattr(self, name)

    @cached_property
    def raw_nutrition(self) -> DataFrame:
        return self.table(tables.RAW_NUTRITION)

    @cached_property
    def raw_prices_bls(self) -> DataFrame:
        return self.table(tables.RAW_PRICES_BLS)

    @cached_property
    def raw_prices_fmap(self) -> DataFrame:
        return self.table(tables.RAW_PRICES_FMAP)

    @cached_property
    def category_crosswalk(self) -> DataFrame:
        return self.table(tables.CATEGORY_CROSSWALK)

    @cached_property
    def bls_series_items(self) -> DataFrame:
        return self.table(tables.BLS_SERIES_ITEMS)

    @cached_property
    def stg_nutrition(self) -> DataFrame:
        return staging.stg_nutrition(self.raw_nutrition)

    @cached_property
    def retail_price_versions(self) -> DataFrame:
        """Retail prices before deduplication, which have the same keys but avoid a shuffle."""
        return staging.retail_price_versions(self.raw_prices_bls)

    @cached_property
    def area_price_versions(self) -> DataFrame:
        """Regional prices before deduplication, which have the same keys but avoid a shuffle."""
        return staging.area_price_versions(self.raw_prices_fmap)

    @cached_property
    def unlabelled_prices(self) -> DataFrame:
        """Deduplicated retail prices, for queries that do not need the label join."""
        return staging.deduplicate_series_prices(self.raw_prices_bls)

    @cached_property
    def unlabelled_series(self) -> DataFrame:
        """Deduplicated, unlabelled retail prices, partitioned for per-series queries."""
        return staging.deduplicate_and_partition_by_series(self.raw_prices_bls)

    @cached_property
    def stg_prices_bls(self) -> DataFrame:
        return staging.stg_prices_bls(self.raw_prices_bls, self.bls_series_items)

    @cached_property
    def stg_prices_fmap(self) -> DataFrame:
        """The rows of the regional price table, without the join to its supplemental indexes."""
        return staging.stg_prices_fmap(self.raw_prices_fmap)

    @cached_property
    def stg_fmap_price_index(self) -> DataFrame:
        return staging.stg_fmap_price_index(self.raw_prices_fmap)

    @cached_property
    def fct_bls_prices(self) -> DataFrame:
        return marts.fct_bls_prices(self.stg_prices_bls)

    @cached_property
    def labelled_series(self) -> DataFrame:
        """The retail price table, partitioned for per-series queries."""
        staged = staging.stg_prices_bls(
            self.raw_prices_bls, self.bls_series_items, by_series=True
        )
        return marts.fct_bls_prices(staged)

    @cached_property
    def fct_fmap_prices(self) -> DataFrame:
        return marts.fct_fmap_prices(self.stg_prices_fmap, self.stg_fmap_price_index)

    @cached_property
    def dim_nutrition(self) -> DataFrame:
        return marts.dim_nutrition(self.stg_nutrition)

    @cached_property
    def fct_nutrition_per_dollar(self) -> DataFrame:
        return self.per_dollar(self.mapped_profile())

    @cached_property
    def mapped_foods(self) -> DataFrame:
        """Foods whose category is in the crosswalk; only these can be joined to prices."""
        return marts.filter_mapped_categories(
            self.stg_nutrition, self.category_crosswalk
        )

    def mapped_profile(self, nutrient: Nutrient | None = None) -> DataFrame:
        """Compute the nutrient profile of the mapped categories, optionally for one nutrient."""
        nutrient_values = marts.food_nutrient_values(self.mapped_foods)
        if nutrient is not None:
            nutrient_values = nutrient_values.filter(nutrient.matches())
        return marts.compute_category_medians(marts.amount_histogram(nutrient_values))

    def per_dollar(self, profile: DataFrame) -> DataFrame:
        """Compute nutrition per dollar, materialising the profile and prices concurrently."""
        mapped_prices = marts.apply_crosswalk(
            self.stg_prices_fmap, self.category_crosswalk
        )
        output_columns = [
            c
            for c in mapped_prices.columns
            if c in tables.FCT_NUTRITION_PER_DOLLAR.columns
        ]
        prices, profile = materialize_all(
            mapped_prices.select(output_columns).drop("fdc_food_category"), profile
        )
        return marts.fct_nutrition_per_dollar(prices, self.category_crosswalk, profile)

    def _archive(self, name: str) -> DataFrame:
        reader = self.spark.read.schema("source_file string, content binary")
        return reader.parquet(self.location(name))
