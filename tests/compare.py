"""Helpers for comparing Spark results against DuckDB or other Spark results."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pricelens.queries import sql
from pricelens.queries.dataset import FEED_ARCHIVES, LOOKUP_ARCHIVE
from pricelens.sources.warehouse import Warehouse
from pricelens.tables import LOOKUPS, RAW_TABLES, Table

INPUTS = [
    *(t.name for t in (*RAW_TABLES, *LOOKUPS)),
    *FEED_ARCHIVES.values(),
    LOOKUP_ARCHIVE,
]
JSON_COLUMNS = {"raw_json", "food_nutrients", "footnotes"}


def read_inputs(data_dir: Path) -> dict[str, pa.Table]:
    return {name: pq.read_table(data_dir / f"{name}.parquet") for name in INPUTS}


def run_sql(name: str, inputs: dict[str, pa.Table]) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name, table in inputs.items():
            connection.register("arrow_input", table)
            connection.execute(
                f"CREATE TABLE {table_name} AS SELECT * FROM arrow_input"
            )
        return pa.table(connection.sql(sql.build_statement(name)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(map(tuple, rows), key=_nulls_first_key)


def count_last_patch_rows(warehouse: Warehouse, table: Table) -> int:
    """Return the row count of the table's latest patch, or 0 if it has no patches."""
    return [0, *warehouse.current(table).patches.values()][-1]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order.

    Floats are compared with a tolerance of 1e-9, and JSON columns are compared after parsing.
    """
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for (got, got_floats), (want, want_floats) in zip(
        _sort_rows(actual), _sort_rows(expected)
    ):
        assert got == want
        assert all(map(_is_close, got_floats, want_floats)), (
            got,
            got_floats,
            want_floats,
        )


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_rows(table: pa.Table) -> list[tuple[tuple, tuple]]:
    exact_columns, float_columns = [], []
    for field in table.schema:
        column = table[field.name]
        values = (
            column.cast("int64") if pa.types.is_timestamp(field.type) else column
        ).to_pylist()
        if field.name in JSON_COLUMNS:
            values = [_canonicalize_json(value) for value in values]
        (float_columns if pa.types.is_floating(field.type) else exact_columns).append(
            values
        )
    rows = sorted(zip(*exact_columns, *float_columns), key=_nulls_first_key)
    return [(row[: len(exact_columns)], row[len(exact_columns) :]) for row in rows]


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _canonicalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _is_close(actual: float | None, expected: float | None) -> bool:
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
