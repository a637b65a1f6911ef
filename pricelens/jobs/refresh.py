"""Daily refresh job: load landing files, build the tables and run data quality checks."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.jobs import build
from pricelens.jobs.gate import GateResult, run_gate
from pricelens.jobs.load import load_raw_tables
from pricelens.operators.frames import count_rows_by_frame, union_all, with_constants
from pricelens.sources.storage import StoragePath
from pricelens.sources.warehouse import Warehouse
from pricelens.tables import RAW_TABLES

log = logging.getLogger(__name__)

# Stages that write tables, in execution order. The quality gate runs after them.
STAGES = ("load", "lookups", "base_tables", "derived_tables")


@dataclass(frozen=True)
class RefreshResult:
    """Result of a completed run: one summary row per table or view, and the quality gate status."""

    summary: DataFrame
    passed: bool


class RunProgress:
    """Tracks a run's completed stages and outcome with marker files under ``<root>/_runs``."""

    _OUTCOME = "outcome"

    def __init__(self, warehouse: Warehouse, resume: bool):
        runs_dir = StoragePath(warehouse.spark, f"{warehouse.root}/_runs")
        last_run = runs_dir.last_name("[0-9]*")
        resumable = (
            resume and last_run and not (runs_dir / last_run / self._OUTCOME).exists()
        )
        self._folder = runs_dir / (
            last_run if resumable else f"{int(last_run or 0) + 1:08d}"
        )
        self._folder.make_folder()

    def is_finished(self, stage: str) -> bool:
        return (self._folder / stage).exists()

    def finish(self, stage: str) -> None:
        (self._folder / stage).write_text("")

    def conclude(self, passed: bool) -> None:
        (self._folder / self._OUTCOME).write_text("passed" if passed else "failed")


def refresh_tables(
    warehouse: Warehouse,
    landing: str,
    crosswalk_df: DataFrame,
    items_df: DataFrame,
    loaded_at: datetime,
    resume: bool = False,
    stop_after: str | None = None,
) -> RefreshResult | None:
    """Load the latest snapshot, publish the lookups and all models, then run the quality gate.

    A failing stage raises, and later stages do not run. With ``resume``, an incomplete run
    continues after its last completed stage. Tables are published atomically, so an interrupted
    stage is safe to rerun. A quality gate failure does not roll back published tables.

    Returns ``None`` if the run is stopped early with ``stop_after``.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"stop_after must be one of {', '.join(STAGES)}")
    actions = {
        "load": lambda: load_raw_tables(
            warehouse, landing, loaded_at, newest_only=True
        ),
        "lookups": lambda: build.publish_lookups(warehouse, crosswalk_df, items_df),
        "base_tables": lambda: build.publish_models(warehouse, build.BASE_TABLES),
        "derived_tables": lambda: build.publish_models(warehouse, build.DERIVED_TABLES),
    }
    progress = RunProgress(warehouse, resume)
    if resume:
        build.register_published_tables(warehouse)
    for stage in STAGES:
        if stage == "base_tables":
            # Views are session-scoped, so a resumed run must recreate them.
            build.publish_models(warehouse, build.STAGING_VIEWS)
        if progress.is_finished(stage):
            log.info("stage %s has already finished", stage)
        else:
            actions[stage]()
            progress.finish(stage)
            log.info("stage %s finished", stage)
        if stage == stop_after:
            return None
    gate_result = run_gate(warehouse)
    progress.conclude(gate_result.passed)
    return RefreshResult(_summarise_run(warehouse, gate_result), gate_result.passed)


def _summarise_run(warehouse: Warehouse, gate_result: GateResult) -> DataFrame:
    checks_df = gate_result.report.groupBy("table_name").agg(
        F.max("checked_rows").alias("row_count"),
        F.count("*").alias("check_count"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
    )
    raw_count_dfs = (
        with_constants(
            count_rows_by_frame(row_count=warehouse.read(table)), table_name=table.name
        )
        for table in RAW_TABLES
    )
    return (
        union_all([*raw_count_dfs, checks_df])
        .fillna(0)
        .withColumn("run_passed", F.lit(gate_result.passed))
    )
