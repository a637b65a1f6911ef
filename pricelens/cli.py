"""Run the jobs and queries from a command line. The exit status is 1 when a run is not a pass."""

import argparse
import csv
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pricelens import tables
from pricelens.jobs import build, load, merge
from pricelens.jobs.forecast import read_series, run_forecast
from pricelens.jobs.gate import run_gate
from pricelens.jobs.merge_steps import InvalidCrosswalkError
from pricelens.jobs.refresh import STAGES, refresh_tables
from pricelens.operators.ridge import DEFAULT_SETTINGS, ForecastSettings
from pricelens.plans.audits import audit_payloads
from pricelens.queries.registry import available_queries
from pricelens.runtime import materialize, temporary_scratch
from pricelens.session import get_session
from pricelens.sources.feeds import FEEDS
from pricelens.sources.landing import scan_files
from pricelens.sources.warehouse import MissingTableError, Warehouse
from pricelens.streaming import live_tables
from pricelens.streaming.ingest import (
    incremental_ingest,
    get_ingest_dir,
    start_continuous_ingest,
)

log = logging.getLogger("pricelens")

_FEEDS = {feed.name: feed for feed in FEEDS}
_MERGES = {
    "nutrition": merge.merge_foods_to_ranking,
    "bls": merge.merge_series_prices,
    "fmap": merge.merge_nutrition_per_dollar,
}
# Each live table, and the stored tables that it is given.
_LIVE_TABLES = {
    "series_inflation": (live_tables.LiveSeriesInflation, [tables.BLS_SERIES_ITEMS]),
    "load_counts": (live_tables.LiveLoadMonitor, [tables.BLS_SERIES_ITEMS]),
    "nutrient_profile": (live_tables.LiveNutrientProfile, []),
    "nutrition_per_dollar": (
        live_tables.LiveNutritionPerDollar,
        [tables.CATEGORY_CROSSWALK, tables.DIM_NUTRITION],
    ),
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = get_session()
    try:
        with temporary_scratch(spark):
            return 0 if options.command(spark, options) else 1
    except (MissingTableError, InvalidCrosswalkError) as error:
        log.error("%s", error)
        return 1


def _audit(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List the landed files and count them by state. Fails if a load would meet a malformed one."""
    files = (scan_files(spark, feed.folder(options.landing)) for feed in FEEDS)
    audit = materialize(audit_payloads(*files))
    _write_report(audit.orderBy("state", "source", "source_file"), options.output)
    totals = dict(audit.groupBy("state").count().collect())
    for state, count in sorted(totals.items()):
        log.info("%s files: %d", state, count)
    return "malformed" not in totals


def _load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Replace the raw tables from the landing folder."""
    feeds = [_FEEDS[name] for name in options.only]
    if options.dry_run:
        _write_report(load.audit_load(spark, options.landing, feeds))
    else:
        _write_report(
            load.load_raw_tables(
                _get_warehouse(spark, options), options.landing, _now(), feeds
            )
        )
    return True


def _rescue(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Replace the raw tables from the readable landed files, and quarantine the others."""
    files = load.load_with_quarantine(
        _get_warehouse(spark, options), options.landing, _now()
    )
    _write_report(files.orderBy("state", "source", "source_file"), options.output)
    return True


def _build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Publish the staging views and analytics tables from the raw tables."""
    warehouse = _get_warehouse(spark, options)
    if options.lookups:
        build.publish_lookups(warehouse, *_load_lookups(warehouse, options.lookups))
    build.build_analytics(warehouse, options.only)
    return True


def _check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run every data check on the published tables."""
    warehouse = _get_warehouse(spark, options)
    build.publish_models(warehouse, build.STAGING_VIEWS)
    gate = run_gate(warehouse)
    _write_report(gate.report)
    return gate.passed


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the daily job: load the newest snapshot, build, and check."""
    warehouse = _get_warehouse(spark, options)
    result = refresh_tables(
        warehouse,
        options.landing,
        *_load_lookups(warehouse, options.lookups),
        loaded_at=_now(),
        resume=options.resume,
        stop_after=options.stop_after,
    )
    if result is None:
        return True
    _write_report(result.summary.orderBy("table_name"))
    return result.passed


def _forecast(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Forecast next month's price of every retail series."""
    warehouse = _get_warehouse(spark, options)
    run = run_forecast(
        warehouse,
        _now(),
        source=read_series(
            warehouse, replace(tables.FCT_BLS_PRICES, name=options.source)
        ),
        target=replace(tables.FCT_BLS_FORECAST, name=options.target),
        settings=ForecastSettings(options.holdout, options.min_train),
        dry_run=options.dry_run,
    )
    _write_report(run.forecasts, options.output and f"{options.output}/forecasts")
    _write_report(run.skipped, options.output and f"{options.output}/skipped")
    return run.succeeded


def _merge(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Merge one feed's landed files into the stored tables."""
    changes = _MERGES[options.feed](_get_warehouse(spark, options), options.landing)
    _write_report(changes.groupBy("change").count())
    return True


def _labels(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Merge label files into the series lookup, and relabel the stored prices."""
    changes = merge.merge_series_labels(_get_warehouse(spark, options), options.lookups)
    _write_report(
        changes.select("series_id", "change").distinct().groupBy("change").count()
    )
    return True


def _deliver(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Merge all feeds and lookups, update the ranking and forecasts, and check the result."""
    warehouse = _get_warehouse(spark, options)
    result = merge.merge_delivery(warehouse, options.landing, options.lookups, _now())
    _write_report(result.summary.orderBy("table_name"))
    return result.passed


def _crosswalk(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load a new crosswalk and update the per-dollar table."""
    _write_report(
        merge.replace_crosswalk(_get_warehouse(spark, options), options.lookups)
    )
    return True


def _ingest(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Append one feed's newly landed files to its raw table."""
    warehouse = _get_warehouse(spark, options)
    feed = _FEEDS[options.feed]
    if options.every:
        start_continuous_ingest(
            warehouse, options.landing, feed, options.every
        ).awaitTermination()
    else:
        incremental_ingest(warehouse, options.landing, feed)
    return True


def _follow(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Bring a live table up to date with the rows that have been ingested."""
    warehouse = _get_warehouse(spark, options)
    kind, inputs = _LIVE_TABLES[options.table]
    live = kind(warehouse, *map(warehouse.read, inputs))
    live.follow(
        get_ingest_dir(warehouse, live.source), options.every
    ).awaitTermination()
    log.info("%s has %d rows", live.table.name, live.read().count())
    return True


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a ready-made query over a data folder."""
    _write_report(
        available_queries()[options.name](spark, options.data), options.output
    )
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricelens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    stored.add_argument(
        "--namespace", default="pricelens", help="prefix of the catalog databases"
    )
    landed = argparse.ArgumentParser(add_help=False)
    landed.add_argument(
        "--landing", required=True, help=f"folder with {', '.join(_FEEDS)} in it"
    )
    looked_up = argparse.ArgumentParser(add_help=False)
    looked_up.add_argument("--lookups", required=True, help="folder of the CSV lookups")
    reported = argparse.ArgumentParser(add_help=False)
    reported.add_argument(
        "--output", help="new folder for the report as Parquet, not to print it"
    )
    streamed = argparse.ArgumentParser(add_help=False)
    streamed.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=command)
        return added

    add(_audit, landed, reported)
    add(_rescue, stored, landed, reported)

    command = add(_load, stored, landed)
    command.add_argument("--only", nargs="+", choices=_FEEDS, default=list(_FEEDS))
    command.add_argument(
        "--dry-run", action="store_true", help="count rows, write nothing"
    )

    command = add(_build, stored)
    command.add_argument("--lookups", help="folder of CSV lookups to publish first")
    command.add_argument(
        "--only", metavar="MODEL", help="build one model and its dependants"
    )

    add(_check, stored)

    command = add(_refresh, stored, landed, looked_up)
    command.add_argument(
        "--resume", action="store_true", help="continue an unfinished run"
    )
    command.add_argument("--stop-after", choices=STAGES)

    command = add(_forecast, stored, reported)
    command.add_argument("--source", default=tables.FCT_BLS_PRICES.name)
    command.add_argument("--target", default=tables.FCT_BLS_FORECAST.name)
    command.add_argument("--holdout", type=int, default=DEFAULT_SETTINGS.holdout)
    command.add_argument("--min-train", type=int, default=DEFAULT_SETTINGS.min_train)
    command.add_argument(
        "--dry-run", action="store_true", help="report, but publish nothing"
    )

    add(_merge, stored, landed).add_argument("feed", choices=_FEEDS)
    add(_labels, stored, looked_up)
    add(_crosswalk, stored, looked_up)
    add(_deliver, stored, landed, looked_up)

    add(_ingest, stored, landed, streamed).add_argument("feed", choices=_FEEDS)
    add(_follow, stored, streamed).add_argument("table", choices=_LIVE_TABLES)

    command = add(_query, reported)
    command.add_argument(
        "name", choices=available_queries(), metavar="NAME", help="%(choices)s"
    )
    command.add_argument("--data", required=True, help="folder of the Parquet tables")
    return parser


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace)


def _load_lookups(warehouse: Warehouse, folder: str) -> list[DataFrame]:
    """Load the lookups. One that has no records in the folder stays as it is published."""
    load.load_lookups(warehouse, folder)
    loaded = {lookup: warehouse.read(raw) for lookup, raw in tables.RAW_LOOKUPS.items()}
    return [
        warehouse.read_or_empty(old) if new.isEmpty() else new
        for old, new in loaded.items()
    ]


def _now() -> datetime:
    return datetime.now(UTC)


def _write_report(rows: DataFrame, output: str | None = None) -> None:
    """Write every row to a new Parquet folder, or else print it, separated by tabs."""
    if output:
        rows.write.parquet(output)
    else:
        printer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        printer.writerow(rows.columns)
        printer.writerows(rows.toLocalIterator())
