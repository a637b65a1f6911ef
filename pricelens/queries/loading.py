"""Queries that load, audit and export landed files."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.functions.payloads import field_count
from pricelens.jobs import load
from pricelens.operators import latest
from pricelens.plans.audits import audit_payloads
from pricelens.queries.dataset import RUN_TIME, Dataset
from pricelens.runtime import new_scratch_dir
from pricelens.sources import workbooks
from pricelens.sources.archive import to_landing_files
from pricelens.sources.feeds import (
    FEEDS,
    FOOD_PAGES,
    PRICE_WORKBOOKS,
    SERIES_RESPONSES,
    Feed,
)
from pricelens.sources.sinks import read_json_landing, write_json_landing
from pricelens.tables import RAW_NUTRITION, RAW_TABLES


def load_food_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the food search pages into a raw table that preserves each food's full payload."""
    return _with_field_count(_load_and_read_feed(Dataset(spark, data_dir), FOOD_PAGES))


def load_series_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price series responses into a raw table with one row per observation."""
    return _load_and_read_feed(Dataset(spark, data_dir), SERIES_RESPONSES)


def load_price_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every sheet of the price workbooks into a raw table of header-keyed records."""
    return _with_field_count(
        _load_and_read_feed(Dataset(spark, data_dir), PRICE_WORKBOOKS)
    )


def load_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lookups into typed tables and return their records."""
    data = Dataset(spark, data_dir)
    return load.load_lookups(data.warehouse(), data.restore_lookups())


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the three raw tables from the landed files and count rows before and after."""
    data = Dataset(spark, data_dir)
    return load.load_raw_tables(
        data.warehouse(*RAW_TABLES), data.restore_landing(*FEEDS), RUN_TIME
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readable landed files, quarantine malformed ones and report each file's status."""
    data = Dataset(spark, data_dir)
    return load.load_with_quarantine(
        data.warehouse(), data.restore_landing(*FEEDS), RUN_TIME
    )


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files that a load would read and the rows that it would write."""
    return load.audit_load(spark, Dataset(spark, data_dir).restore_landing(*FEEDS))


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed workbooks into one typed row per non-empty cell."""
    landing_dir = Dataset(spark, data_dir).restore_landing(PRICE_WORKBOOKS)
    return workbooks.scan_workbook_cells(PRICE_WORKBOOKS.files(spark, landing_dir))


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its size, load eligibility and a summary of its contents."""
    data = Dataset(spark, data_dir)
    return audit_payloads(*(to_landing_files(data.archive(feed)) for feed in FEEDS))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the raw observations from the latest snapshot of each basket of series."""
    return latest.latest_snapshot(Dataset(spark, data_dir).raw_prices_bls)


def export_json_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw foods as JSON Lines and read the export back."""
    export_dir = new_scratch_dir(spark, "exports")
    write_json_landing(Dataset(spark, data_dir).raw_nutrition, export_dir)
    return read_json_landing(spark, export_dir, RAW_NUTRITION.ddl)


def _load_and_read_feed(data: Dataset, feed: Feed) -> DataFrame:
    warehouse = data.warehouse()
    load.load_raw_tables(warehouse, data.restore_landing(feed), RUN_TIME, [feed])
    return warehouse.read(feed.table)


def _with_field_count(raw: DataFrame) -> DataFrame:
    return raw.withColumn("field_count", field_count("raw_json"))
