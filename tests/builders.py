"""Test data builders. All foods, series, prices and files are synthetic."""

import io
import json
import zipfile
from datetime import UTC, date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelens.sources.feeds import Feed
from pricelens.tables import Table

FIRST_LOAD_TIME = datetime(2025, 1, 10, 23, 59, 59, 999_999, tzinfo=UTC)
SECOND_LOAD_TIME = datetime(2025, 2, 11, tzinfo=UTC)
THIRD_LOAD_TIME = datetime(2025, 3, 12, 6, 30, tzinfo=UTC)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_arrow_table(schema: Table | str, rows: list[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(getattr(schema, "ddl", schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: Table | str, rows: list[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted values with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def month(offset: int, start_year: int = 2022) -> date:
    return date(start_year + offset // 12, offset % 12 + 1, 1)


def make_observation(
    series, period, value, year="2024", file="f1", at=FIRST_LOAD_TIME, latest=None
) -> dict:
    return {
        "source_file": file,
        "series_id": series,
        "year": year,
        "period": period,
        "value": value,
        "latest": latest,
        "footnotes": "[{}]",
        "loaded_at": at,
    }


def make_observations(series, prices, **kwargs) -> list[dict]:
    """Build monthly observations starting in January 2022; a ``None`` price skips that month."""
    return [
        make_observation(
            series, f"M{month(i).month:02d}", str(price), str(month(i).year), **kwargs
        )
        for i, price in enumerate(prices)
        if price is not None
    ]


def make_area_record(category, region, month_offset, price=None, **overrides) -> dict:
    """Build a worksheet record dated ``month_offset`` months after January 2016."""
    return {
        "Year": month(month_offset, 2016).year,
        "Month": month(month_offset, 2016).month,
        "EFPG_code": category,
        "EFPG_name": f"Category {category}",
        "Metroregion_code": region,
        "Metroregion_name": "National" if region == 0 else f"Area {region}",
        "Unit_value_mean_wtd": price,
        **overrides,
    }


def make_worksheet_rows(
    records, file="prices.xlsx", sheet="Data", at=FIRST_LOAD_TIME
) -> list[tuple]:
    payloads = (r if isinstance(r, str) else json.dumps(r) for r in records)
    return [
        (file, sheet, index, payload, at)
        for index, payload in enumerate(payloads, start=1)
    ]


def make_nutrient(value, number="203", unit="G", name="Protein") -> dict:
    return {
        "nutrientNumber": number,
        "nutrientName": name,
        "unitName": unit,
        "value": value,
    }


def make_food(
    fdc_id, category, *nutrients, data_type="Foundation", **overrides
) -> dict:
    return {
        "fdcId": fdc_id,
        "description": f"Food {fdc_id}",
        "dataType": data_type,
        "foodCategory": category,
        "foodNutrients": list(nutrients),
        **overrides,
    }


def make_food_rows(foods, file="page.json", at=FIRST_LOAD_TIME) -> list[tuple]:
    return [
        (file, food["fdcId"], json.dumps(food, ensure_ascii=False), at)
        for food in foods
    ]


def make_food_page(*foods) -> str:
    return json.dumps({"totalPages": 1, "foods": foods}, indent=2, ensure_ascii=False)


def make_series_response(rows: list[dict]) -> str:
    by_series = {}
    for row in rows:
        point = {
            key: row[key] for key in ("year", "period", "value", "latest") if row[key]
        }
        by_series.setdefault(row["series_id"], []).append(point)
    series = [
        {"seriesID": series_id, "data": points}
        for series_id, points in by_series.items()
    ]
    return json.dumps(
        {"status": "REQUEST_SUCCEEDED", "Results": {"series": series}}, indent=2
    )


def make_price_workbook(records: list[dict]) -> bytes:
    header = list(dict.fromkeys(key for record in records for key in record))
    rows = [header, *([record.get(key) for key in header] for record in records)]
    return make_workbook({"Data": make_sheet_xml(rows)})


def make_sheet_xml(rows: list[list]) -> str:
    """Serialize rows to worksheet XML, omitting empty rows and ``None`` cells."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_num: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_num}", v)
            for i, v in enumerate(values)
        )
        return f'<row r="{row_num}">{"".join(cells)}</row>' if values else ""

    return "".join(
        render_row(row_num, values) for row_num, values in enumerate(rows, start=1)
    )


def make_workbook(
    sheets: dict[str, str], strings="", styles="", settings="", prefix=""
) -> bytes:
    """Build an ``.xlsx`` file from XML fragments for sheet data, shared strings and styles."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        relationships = "".join(
            f'<Relationship Id="r{i}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return (
            f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships}</Relationships>'
        )

    sheet_tags = "".join(
        f'<sheet name={quoteattr(n)} r:id="r{i}"/>' for i, n in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
            f"{settings}<sheets>{sheet_tags}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            *(("worksheet", f"worksheets/s{i}.xml") for i in range(len(sheets))),
            ("sharedStrings", "/xl/sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    for i, xml in enumerate(sheets.values()):
        parts[f"xl/worksheets/s{i}.xml"] = (
            f'<{prefix}worksheet xmlns="{_SPREADSHEET_NS}" xmlns:x="{_SPREADSHEET_NS}">'
            f"<{prefix}sheetData>{xml}</{prefix}sheetData></{prefix}worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def write_files(directory: Path, files: dict[str, str | bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def write_landing_files(
    landing_dir: Path, feed: Feed, files: dict[str, str | bytes]
) -> str:
    write_files(landing_dir / feed.name, files)
    return str(landing_dir)
