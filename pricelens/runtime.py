"""Session-level helpers for shared scratch space, materialization and concurrent actions."""

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.sizing import read_dense_parquet

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_temporary_root = contextvars.ContextVar[str | None]("temporary_root", default=None)


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access and that survives executor loss.

    The path is under ``spark.checkpoint.dir``, which may only be left unset in local mode.
    """
    root = (
        _temporary_root.get()
        or spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder on shared storage"
            )
        root = _get_local_scratch_dir().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place this context's scratch directories under a temporary root that is deleted on exit."""
    temp_dir = new_scratch_dir(spark, "temporary")
    token = _temporary_root.set(temp_dir)
    try:
        yield
    finally:
        _temporary_root.reset(token)
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="pricelens-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch space and read the result back.

    Unlike a cache, the result survives executor loss and gives Spark accurate size statistics
    for broadcast decisions. If ``dense`` is set, input splits are sized by row count.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession, "rows")
    rows.write.parquet(scratch_dir)
    if dense:
        return read_dense_parquet(rows.sparkSession, rows.schema, scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    actions = [functools.partial(materialize, df) for df in dfs]
    return run_concurrently(dfs[0].sparkSession, actions)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle task slots.

    All actions run to completion. The first failure, in input order, is then raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
