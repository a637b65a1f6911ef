"""Load landed files and CSV lookups into their raw tables."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.frames import count_rows_by_frame, union_all, with_constants
from pricelens.operators.joins import as_lookup
from pricelens.operators.latest import keep_latest_files
from pricelens.runtime import run_concurrently
from pricelens.sources.feeds import FEEDS, Feed
from pricelens.sources.landing import list_files, read_files
from pricelens.sources.lookups import load_seed
from pricelens.sources.warehouse import TableVersion, Warehouse
from pricelens.tables import QUARANTINE, RAW_LOOKUPS, Table

log = logging.getLogger(__name__)


def load_raw_tables(
    warehouse: Warehouse,
    landing: str,
    loaded_at: datetime,
    feeds: Sequence[Feed] = FEEDS,
    newest_only: bool = False,
) -> DataFrame:
    """Overwrite the raw table of each selected feed, and report its file and row counts.

    With ``newest_only``, superseded snapshots are skipped but not deleted.
    """

    def select_files(feed: Feed) -> DataFrame:
        files_df = feed.listing(warehouse.spark, landing)
        return (
            keep_latest_files(files_df) if newest_only and feed.restated else files_df
        )

    listings = run_concurrently(
        warehouse.spark, [partial(select_files, feed) for feed in feeds]
    )
    previous_dfs = [warehouse.read_or_empty(feed.table) for feed in feeds]
    replaced_tables = _load_listings(warehouse, dict(zip(feeds, listings)), loaded_at)
    return union_all(
        _feed_counts(
            feed,
            file_count=files_df,
            rows_before=previous_df,
            rows_after=warehouse.read(feed.table),
        ).withColumn("replaced", F.lit(feed.table in replaced_tables))
        for feed, files_df, previous_df in zip(feeds, listings, previous_dfs)
    )


def load_with_quarantine(
    warehouse: Warehouse, landing: str, loaded_at: datetime
) -> DataFrame:
    """Load the valid landed files and quarantine the malformed ones.

    Every file is parsed, regardless of its name. A malformed file is never partially loaded; it
    is copied to the quarantine table with the failure reason so it can be refetched. The report
    has one row per file: ``loaded`` with its row count or ``quarantined`` with its size in bytes.
    """

    def validate_files(feed: Feed) -> tuple[DataFrame, DataFrame]:
        files_df = list_files(warehouse.spark, feed.folder(landing))
        errors_df = as_lookup(feed.faults(read_files(files_df)))
        malformed_df = read_files(files_df.join(errors_df, "source_file", "left_semi"))
        quarantine_df = with_constants(
            malformed_df.join(errors_df, "source_file"), source=feed.name
        )
        return files_df.join(errors_df, "source_file", "left_anti"), quarantine_df

    valid_listings, quarantine_dfs = zip(
        *run_concurrently(warehouse.spark, [partial(validate_files, f) for f in FEEDS])
    )
    quarantine_version = warehouse.stage(QUARANTINE, union_all(quarantine_dfs))
    replaced_tables = _load_listings(
        warehouse, dict(zip(FEEDS, valid_listings)), loaded_at
    )
    warehouse.publish(QUARANTINE, quarantine_version)

    def build_load_report(feed: Feed, files_df: DataFrame) -> DataFrame:
        loaded_df = warehouse.read(feed.table).filter(
            F.lit(feed.table in replaced_tables)
        )
        counts_df = files_df.join(
            loaded_df.groupBy("source_file").count(), "source_file", "left"
        )
        report_exprs = (
            "source_file",
            "'loaded' AS state",
            "zeroifnull(count) AS row_count",
        )
        return with_constants(counts_df.selectExpr(*report_exprs), source=feed.name)

    quarantine_report_df = warehouse.read(QUARANTINE).selectExpr(
        "source",
        "source_file",
        "'quarantined' AS state",
        "0L AS row_count",
        "bigint(length(content)) AS quarantined_bytes",
        "reason",
    )
    return union_all(
        [*map(build_load_report, FEEDS, valid_listings), quarantine_report_df]
    )


def audit_load(
    spark: SparkSession, landing: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Report each feed's file and row counts without modifying any table (dry run)."""
    listings = run_concurrently(
        spark, [partial(feed.listing, spark, landing) for feed in feeds]
    )
    return union_all(
        _feed_counts(
            feed, file_count=files_df, row_count=feed.parse(read_files(files_df))
        )
        for feed, files_df in zip(feeds, listings)
    )


def load_lookups(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite the raw table of each lookup from its CSV files, and return the stored records.

    A lookup with no records gets an empty table. A malformed file leaves both tables unchanged.
    """

    def stage_lookup(lookup: Table, raw_table: Table) -> TableVersion:
        return warehouse.stage(raw_table, load_seed(warehouse.spark, folder, lookup))

    staged_versions = run_concurrently(
        warehouse.spark, [partial(stage_lookup, *pair) for pair in RAW_LOOKUPS.items()]
    )
    for raw_table, version in zip(RAW_LOOKUPS.values(), staged_versions):
        warehouse.publish(raw_table, version)
    return union_all(
        with_constants(warehouse.read(raw_table), lookup_name=lookup.name)
        for lookup, raw_table in RAW_LOOKUPS.items()
    )


def overwrite_tables(
    warehouse: Warehouse, dfs_by_table: dict[Table, DataFrame]
) -> set[Table]:
    """Overwrite multiple tables, and return those whose input was non-empty.

    All tables are staged before any is published, so a malformed file leaves them all unchanged.
    An empty input is treated as a failed fetch: it never overwrites an existing table, but does
    create a missing one.
    """
    write_tasks = [
        partial(warehouse.stage, table, df) for table, df in dfs_by_table.items()
    ]
    replaced_tables = set()
    for table, version in zip(
        dfs_by_table, run_concurrently(warehouse.spark, write_tasks)
    ):
        if warehouse.read_version(table, version).isEmpty():
            log.warning("found no rows for %s; what it holds is kept", table.name)
        else:
            replaced_tables.add(table)
        if table in replaced_tables or warehouse.current(table) is None:
            warehouse.publish(table, version)
    return replaced_tables


def _load_listings(
    warehouse: Warehouse, listings: dict[Feed, DataFrame], loaded_at: datetime
) -> set[Table]:
    dfs_by_table = {
        f.table: f.raw_rows(read_files(files_df), loaded_at)
        for f, files_df in listings.items()
    }
    return overwrite_tables(warehouse, dfs_by_table)


def _feed_counts(feed: Feed, **dfs: DataFrame) -> DataFrame:
    return with_constants(
        count_rows_by_frame(**dfs), source=feed.name, table_name=feed.table.name
    )
