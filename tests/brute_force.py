"""Single-process reference implementations for results that cannot be expressed in SQL."""

import csv
import io
import json
import math
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from xml.dom import minidom

import numpy as np
import pyarrow as pa

from pricelens.queries.dataset import RUN_TIME
from pricelens.tables import BLS_SERIES_ITEMS, CATEGORY_CROSSWALK, RAW_PRICES_FMAP
from tests.builders import make_arrow_table


def read_workbook_cells(archive: pa.Table) -> pa.Table:
    cells = [
        (file["source_file"], *cell)
        for file in archive.to_pylist()
        if file["source_file"].endswith(".xlsx")
        for cell in _iter_cells(zipfile.ZipFile(io.BytesIO(file["content"])))
    ]
    return make_arrow_table(
        "source_file string, sheet_name string, row_no bigint, column_no bigint, "
        "cell_type string, number_value double, text_value string",
        cells,
    )


def read_worksheet_records(archive: pa.Table) -> pa.Table:
    sheets = defaultdict(lambda: defaultdict(dict))
    for cell in read_workbook_cells(archive).to_pylist():
        file, sheet, row, column, cell_type, number, text = cell.values()
        if cell_type == "number":
            sheets[file, sheet][row][column] = (
                int(number) if number.is_integer() else number
            )
        else:
            sheets[file, sheet][row][column] = (
                text == "true" if cell_type == "boolean" else text
            )
    records = []
    for (file, sheet), rows in sheets.items():
        for row in range(2, max(rows) + 1):
            columns = range(1, max(rows[row], default=0) + 1)
            record = {rows[1].get(c, f"col_{c - 1}"): rows[row].get(c) for c in columns}
            records.append((file, sheet, row - 1, json.dumps(record), RUN_TIME))
    return make_arrow_table(RAW_PRICES_FMAP, records)


def read_lookup_records(archive: pa.Table) -> pa.Table:
    records = []
    for name, content in zip(*archive.to_pydict().values()):
        if not name.endswith(".csv"):
            continue
        lookup = (
            CATEGORY_CROSSWALK if name == "category_crosswalk.csv" else BLS_SERIES_ITEMS
        )
        for fields in csv.DictReader(io.StringIO(content, newline="")):
            record = {key: text or None for key, text in fields.items()}
            if record.get("fmap_efpg_code"):
                record["fmap_efpg_code"] = int(record["fmap_efpg_code"])
            records.append(record | {"lookup_name": lookup.name, "source_file": name})
    lineage_ddl = "lookup_name string, source_file string"
    return make_arrow_table(
        f"{lineage_ddl}, {CATEGORY_CROSSWALK.ddl}, {BLS_SERIES_ITEMS.ddl}", records
    )


def impute_missing_prices(valid_prices: pa.Table) -> pa.Table:
    """Impute prices per category by least squares on a dense matrix of region and month dummies."""
    log_prices_by_category = defaultdict(dict)
    for row in valid_prices.to_pylist():
        region_month = row["region_code"], row["year"] * 12 + row["month_num"] - 1
        log_prices_by_category[row["efpg_code"]][region_month] = math.log(
            row["mean_unit_value"]
        )
    estimates = [
        (category, region, date(month // 12, month % 12 + 1, 1), estimate)
        for category, log_prices in log_prices_by_category.items()
        for region, month, estimate in _estimate_missing_cells(log_prices)
    ]
    schema = "efpg_code bigint, region_code bigint, month_date date, estimated_unit_value double"
    return make_arrow_table(schema, estimates)


def ridge_forecast(prices: list[float], penalty: float = 1.0) -> float:
    """Forecast the next price without flooring. The series must be gapless and start in January."""
    angles = 2 * np.pi * np.arange(1, len(prices) + 1) / 12
    features = np.column_stack([prices, np.sin(angles), np.cos(angles)])
    x_train = features[:-1]
    y_train = np.array(prices[1:])
    scale = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), np.inf)
    x_scaled = (features - x_train.mean(axis=0)) / scale
    x_augmented = np.vstack([x_scaled[:-1], math.sqrt(penalty) * np.eye(3)])
    weights = np.linalg.lstsq(
        x_augmented, np.append(y_train - y_train.mean(), [0, 0, 0])
    )[0]
    return float(y_train.mean() + x_scaled[-1] @ weights)


def _estimate_missing_cells(
    log_prices: dict[tuple[int, int], float],
) -> Iterator[tuple]:
    regions = sorted({region for region, _ in log_prices})
    months = range(
        min(month for _, month in log_prices), max(month for _, month in log_prices) + 1
    )

    def encode_dummies(region: int, month: int) -> np.ndarray:
        return np.array(
            [r == region for r in regions] + [m == month for m in months], float
        )

    design = np.array([encode_dummies(*region_month) for region_month in log_prices])
    pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
    effects = pseudoinverse @ np.array(list(log_prices.values()))
    for region in regions:
        observed_months = {month for r, month in log_prices if r == region}
        for month in (
            set(range(min(observed_months), max(observed_months))) - observed_months
        ):
            features = encode_dummies(region, month)
            is_estimable = np.allclose(features @ pseudoinverse @ design, features)
            yield region, month, math.exp(features @ effects) if is_estimable else None


def _iter_cells(workbook: zipfile.ZipFile) -> Iterator[tuple]:
    def read_elements(part: str, tag: str) -> list:
        return minidom.parseString(workbook.read(f"xl/{part}")).getElementsByTagName(
            tag
        )

    def get_text(parent, tag: str) -> str:
        return "".join(
            n.data for e in parent.getElementsByTagName(tag) for n in e.childNodes
        )

    strings = [get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")]
    formats = [
        style.getAttribute("numFmtId")
        for styles in read_elements("styles.xml", "cellXfs")
        for style in styles.childNodes
    ]
    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    for sheet in read_elements("workbook.xml", "sheet"):
        for cell in read_elements(targets[sheet.getAttribute("r:id")], "c"):
            address, cell_type, style = map(cell.getAttribute, "rts")
            coords = (
                sheet.getAttribute("name"),
                int(address[1:]),
                ord(address[0]) - ord("A") + 1,
            )
            value = get_text(cell, "v")
            if cell_type in ("s", "inlineStr"):
                yield *coords, "text", None, (
                    strings[int(value)] if value else get_text(cell, "t")
                )
            elif cell_type == "b":
                yield *coords, "boolean", None, json.dumps(value == "1")
            elif cell_type == "e":
                yield *coords, "error", None, value
            elif style and formats[int(style)] == "14":
                yield *coords, "date", None, str(
                    datetime(1899, 12, 30) + timedelta(float(value))
                )
            else:
                yield *coords, "number", float(value), None
