import pytest

from tests.llm.corpus import make_documents, make_edge_case_documents


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def given(spark, data_dir):
    """Collect the input documents, left-joined to their quality labels."""
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    return docs.join(labels, "doc_id", "left").orderBy("doc_id").collect()


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def empty(spark):
    return make_documents(spark, [])


@pytest.fixture
def many_tasks(configured):
    """Disable AQE partition coalescing so small shuffles use all partitions, like large ones."""
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
