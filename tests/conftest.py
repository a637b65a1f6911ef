import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest

from pricelens.session import get_session
from pricelens.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(settings):
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def no_broadcasts(configured, monkeypatch):
    """Disable size-based broadcasts so joins are planned as if both sides were large."""
    monkeypatch.setattr("pricelens.operators.joins.BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr("pricelens.operators.joins.BROADCAST_LIMIT_ROWS", -1)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
