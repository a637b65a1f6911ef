"""Fault injection helpers that simulate job crashes and executor loss."""

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from pricelens.sources.warehouse import Warehouse
from pricelens.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_before_publish(target_table: Table) -> AbstractContextManager:
    """Crash a job after the table's files are written but before they are published."""
    original_publish = Warehouse.publish

    def publish_or_crash(warehouse, table, version):
        if table is target_table:
            raise SimulatedCrash(target_table.name)
        original_publish(warehouse, table, version)

    return patch.object(Warehouse, "publish", publish_or_crash)


@contextmanager
def losing_shuffle_output(spark: SparkSession, max_failures: int = 3) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all shuffle output.

    Spark allows four attempts per stage, so three failures cannot exhaust its retries.
    """
    spark_env = spark.sparkContext._jsc.env()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(max_failures):
            if not stop_event.wait(timeout=0.8):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
