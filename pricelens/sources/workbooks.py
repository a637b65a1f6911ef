"""Read cells and header-keyed records from ``.xlsx`` workbooks."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelens.operators.frames import compute_once
from pricelens.operators.sizing import repartition_for_parallelism
from pricelens.sources import xlsx

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 512 * 1024

_FILE_SCHEMA = "source_file string, fault string"
_BLOCK_METADATA_SCHEMA = (
    f"{_FILE_SCHEMA}, sheet_name string, rows_before bigint, from_1904 boolean"
)
_CELL_SCHEMA = (
    "struct<column_no bigint, cell_type string, number_value double, text_value string>"
)
_XML_BLOCK_SCHEMA = f"{_BLOCK_METADATA_SCHEMA}, xml binary, strings map<int, string>, date_styles array<string>"
_PARSED_BLOCK_SCHEMA = f"{_BLOCK_METADATA_SCHEMA}, sheet_rows array<struct<row_no bigint, cells array<{_CELL_SCHEMA}>>>"

# The serial number of 1970-01-01 depends on the workbook's date system. The 1900 system counts
# the nonexistent 29 February 1900 as day 60, so earlier dates are off by one.
_UNIX_EPOCH_SERIAL_SQL = """CASE
    WHEN from_1904 THEN 24107
    WHEN cell.number_value >= 1 AND cell.number_value < 60 THEN 25568
    ELSE 25569
END"""

# Format ``cell`` as text: whole numbers without decimals, and dates with second precision.
_CELL_TEXT_SQL = f"""CASE
    WHEN cell.cell_type = 'date' THEN left(string(coalesce(
        try_add(TIMESTAMP_NTZ '1970-01-01', try_multiply(
            INTERVAL 1 SECOND, round((cell.number_value - {_UNIX_EPOCH_SERIAL_SQL}) * 86400))),
        try_cast(cell.text_value AS timestamp_ntz))), 19)
    WHEN cell.number_value IS NULL THEN cell.text_value
    WHEN cell.number_value != rint(cell.number_value) THEN string(cell.number_value)
    WHEN abs(cell.number_value) < 1e18 THEN string(bigint(cell.number_value))
    ELSE format_string('%.0f', cell.number_value)
END"""

# Key each column in a block by its header, falling back to col_<i> (zero-based).
_HEADER_SQL = f"""if(
    get(sheet_rows, 0).row_no = 1, transform(sheet_rows[0].cells, cell -> {_CELL_TEXT_SQL}), array()
)"""
_COLUMN_KEYS_SQL = """transform(
    sequence(0, array_max(transform(sheet_rows, stored -> size(stored.cells)))),
    i -> coalesce(get(header, i), concat('col_', i))
)"""

# Each JSON-encoded key and the column offset to its next duplicate, or 0 if there is none.
_COLUMN_METADATA_SQL = """transform(keys, (key, i) -> struct(
    btrim(to_json(array(key)), '[]') AS json_key,
    array_position(slice(keys, i + 2, size(keys)), key) AS next_repeat
))"""

# Serialize ``cells`` as a JSON object, preserving types. Duplicate keys keep the rightmost value.
_RECORD_JSON_SQL = f"""concat('{{', array_join(transform(cells, (cell, i) -> CASE
    WHEN columns[i].next_repeat > 0 AND i + columns[i].next_repeat < size(cells) THEN NULL
    WHEN cell.cell_type IN ('number', 'boolean') THEN concat(columns[i].json_key, ':', {_CELL_TEXT_SQL})
    ELSE concat(columns[i].json_key, ':', btrim(to_json(array({_CELL_TEXT_SQL})), '[]'))
END), ','), '}}')"""


def scan_workbook_cells(
    workbooks_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one typed row per non-empty cell. Formula cells use their cached value."""
    return (
        scan_workbooks(workbooks_df, block_bytes)
        .select("*", F.inline("sheet_rows"))
        .where("row_no > rows_before")
        .withColumn("cell", F.explode("cells"))
        .where("cell.cell_type IS NOT NULL")
        .selectExpr(
            "source_file",
            "sheet_name",
            "row_no",
            "cell.column_no",
            "cell.cell_type",
            "if(cell.cell_type = 'number', cell.number_value, NULL) AS number_value",
            f"if(cell.cell_type = 'number', NULL, {_CELL_TEXT_SQL}) AS text_value",
        )
    )


def worksheet_records(
    workbooks_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one JSON record per row below the header, for every sheet of every workbook."""
    return sheet_rows_to_records(scan_workbooks(workbooks_df, block_bytes))


def scan_workbooks(
    workbooks_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per sheet block, with parsed ``sheet_rows``. A malformed file fails the job.

    A block owns the rows with ``row_no > rows_before``; it also repeats the header row.
    Blocks are repartitioned before parsing to distribute a large workbook across tasks.
    """
    return _parse_workbook_blocks(workbooks_df, block_bytes, strict=True)


def workbook_faults(workbooks_df: DataFrame) -> DataFrame:
    """Return ``source_file`` and ``reason`` for each file ``scan_workbooks`` would reject."""
    errors_df = _parse_workbook_blocks(workbooks_df, BLOCK_BYTES, strict=False).where(
        "fault IS NOT NULL"
    )
    return errors_df.groupBy("source_file").agg(F.min("fault").alias("reason"))


def sheet_rows_to_records(blocks_df: DataFrame) -> DataFrame:
    """Convert each row to a JSON object in ``raw_json``, keyed by the sheet's header.

    A record spans the first column through the row's last stored cell. A missing row that
    precedes a stored row produces an empty record.
    """
    for name, expression in {
        "header": _HEADER_SQL,
        "keys": _COLUMN_KEYS_SQL,
        "columns": _COLUMN_METADATA_SQL,
    }.items():
        blocks_df = compute_once(blocks_df, **{name: F.expr(expression)})
    explode_rows_sql = """inline(transform(sheet_rows, (stored, i) -> struct(
        stored.row_no, stored.cells, coalesce(get(sheet_rows, i - 1).row_no, 1) AS row_above
    )))"""
    return (
        blocks_df.selectExpr("*", explode_rows_sql)
        .where("row_no > greatest(rows_before, 1)")
        .selectExpr("*", "explode(sequence(row_above, row_no - 1)) AS row_index")
        .selectExpr(
            "source_file",
            "sheet_name",
            "row_index",
            f"if(row_index = row_no - 1, {_RECORD_JSON_SQL}, '{{}}') AS raw_json",
        )
    )


def _parse_workbook_blocks(
    workbooks_df: DataFrame, block_bytes: int, strict: bool
) -> DataFrame:
    def split_file(file: dict) -> Iterator[dict]:
        return xlsx.split_workbook(file["content"], block_bytes)

    def parse_block(block: dict) -> Iterator[dict]:
        strings = dict(block["strings"])
        date_styles = set(block["date_styles"])
        yield {"sheet_rows": xlsx.parse_block(block["xml"], strings, date_styles)}

    blocks_df = _flat_map_rows(
        workbooks_df.select("source_file", "content"),
        split_file,
        _XML_BLOCK_SCHEMA,
        strict,
    )
    repartitioned_df = repartition_for_parallelism(
        blocks_df, "source_file", "sheet_name", "rows_before"
    )
    return _flat_map_rows(repartitioned_df, parse_block, _PARSED_BLOCK_SCHEMA, strict)


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], schema: str, strict: bool
) -> DataFrame:
    """Flat-map ``func`` over the rows, merging each result with its input row.

    Errors are raised if ``strict`` is set, and recorded in ``fault`` otherwise.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_row(row: dict) -> Iterator[dict]:
        try:
            yield from [{}] if row.get("fault") else func(row)
        except MemoryError:
            raise
        except Exception as error:
            if strict:
                raise ValueError(
                    f"malformed file {row['source_file']}: {error!r}"
                ) from error
            yield {"fault": repr(error)}

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for index in range(batch.num_rows):
                (row,) = batch.slice(index, 1).to_pylist()
                for result in process_row(row):
                    yield pa.RecordBatch.from_pylist([row | result], arrow_schema)

    return df.mapInArrow(process_partition, schema)
