"""Executor-side parsing of ``.xlsx`` workbooks (ECMA-376), for which Spark has no reader.

A zip archive is not splittable, but decompression is cheap compared with XML parsing. One task
splits a workbook's sheets into self-contained blocks of rows, which are then parsed in parallel.
"""

import functools
import io
import posixpath
import re
import string
from collections.abc import Iterator
from typing import IO
from xml.etree.ElementTree import Element, fromstring
from zipfile import ZipFile

# Built-in number formats for dates and times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[01][0-9A-F]|005F)_", re.IGNORECASE)
_ROOT_TAG_PATTERN = re.compile(rb"<([\w.-]+:|)worksheet\b")
_ROW_START_PATTERN = re.compile(
    rb"""<(?:[\w.-]+:)?row(?=[\s/>])(?:[^>]*?\sr\s*=\s*["'](\d+))?"""
)
_INTEGER_PATTERN = re.compile(rb">\s*(\d{1,9})\s*<")


def split_workbook(content: bytes, block_bytes: int) -> Iterator[dict]:
    """Yield blocks of sheet XML, each with the shared strings and styles needed to parse it."""
    with ZipFile(io.BytesIO(content)) as book:
        workbook_part = dict(_read_relationships(book, "").values())["officeDocument"]
        workbook = fromstring(book.read(workbook_part))
        relationships = _read_relationships(book, workbook_part)
        parts = dict(relationships.values())
        strings = [
            _parse_string_item(item)
            for item in _read_xml_part(book, parts.get("sharedStrings"))
        ]
        date_styles = _find_date_styles(_read_xml_part(book, parts.get("styles")))
        uses_1904_dates = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.iterfind("{*}workbookPr")
        )
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            (relationship_id,) = (
                value for name, value in sheet.items() if name.endswith("}id")
            )
            with book.open(relationships[relationship_id][1]) as stream:
                for rows_before, xml in _split_sheet(stream, block_bytes):
                    candidate_indices = map(int, set(_INTEGER_PATTERN.findall(xml)))
                    yield {
                        "sheet_name": sheet.get("name"),
                        "rows_before": rows_before,
                        "from_1904": uses_1904_dates,
                        "xml": xml,
                        "strings": [
                            (i, strings[i])
                            for i in candidate_indices
                            if i < len(strings)
                        ],
                        "date_styles": date_styles,
                    }


def parse_block(
    xml: bytes, strings: dict[int, str], date_styles: set[str]
) -> list[tuple]:
    """Parse a block's stored rows into ``(row_no, [(column_no, cell_type, number, text), ...])``.

    Missing cells that precede a stored cell are padded with ``None``.
    """
    sheet = fromstring(xml)
    namespace = sheet.tag[: sheet.tag.find("}") + 1]
    get_column_number = functools.cache(_parse_column_number)
    rows = []
    row_no = 0
    for row in sheet.iter(namespace + "row"):
        row_no = int(row.get("r", row_no + 1))
        cells = []
        for cell in row.iter(namespace + "c"):
            column_no = (
                get_column_number(cell.get("r", "").rstrip(string.digits))
                or len(cells) + 1
            )
            while len(cells) < column_no:
                cells.append(None)
            cells[column_no - 1] = (
                column_no,
                *_parse_cell_value(cell, namespace, strings, date_styles),
            )
        rows.append((row_no, cells))
    return rows


def _split_sheet(stream: IO[bytes], block_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Split a sheet on row boundaries, yielding ``(preceding row number, XML document)`` pairs.

    Each block after the first repeats the sheet's XML through its first row to include the
    header, followed by an empty placeholder row from which row numbering resumes.
    """
    buffer = stream.read(block_bytes)
    root_match = _ROOT_TAG_PATTERN.search(buffer)
    prefix = root_match[1] if root_match else b""
    row_end_tag = b"</%brow>" % prefix
    header_xml, preamble, rows_before = b"", b"", 0
    while chunk := stream.read(block_bytes):
        rows_xml, separator, remainder = buffer.rpartition(row_end_tag)
        if separator:
            closing_tags = b"</%bsheetData></%bworksheet>" % (prefix, prefix)
            yield rows_before, preamble + rows_xml + row_end_tag + closing_tags
            for row_no in _ROW_START_PATTERN.findall(rows_xml):
                rows_before = int(row_no or rows_before + 1)
            header_xml = header_xml or rows_xml.partition(row_end_tag)[0] + row_end_tag
            preamble = header_xml + b'<%brow r="%d"/>' % (prefix, rows_before)
        buffer = remainder + chunk
    yield rows_before, preamble + buffer


def _parse_cell_value(
    cell: Element, namespace: str, strings: dict[int, str], date_styles: set[str]
) -> tuple:
    cell_type = cell.get("t", "n")
    if (
        cell_type == "inlineStr"
        and (inline_string := cell.find(namespace + "is")) is not None
    ):
        return "text", None, _parse_string_item(inline_string)
    raw_value = cell.findtext(namespace + "v")
    if cell_type == "str" and raw_value is not None:
        return "text", None, _unescape(raw_value)
    if not raw_value:
        return None, None, None
    if cell_type == "n":
        return (
            "date" if cell.get("s", "0") in date_styles else "number",
            float(raw_value),
            None,
        )
    if cell_type == "s":
        return "text", None, strings[int(raw_value)]
    if cell_type == "b":
        return "boolean", None, "true" if raw_value in ("1", "true") else "false"
    return {"e": "error", "d": "date"}.get(cell_type, "text"), None, raw_value


def _parse_string_item(item: Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic guides."""
    runs = (
        run for child in item if not child.tag.endswith("}rPh") for run in child.iter()
    )
    return _unescape("".join(run.text or "" for run in runs if run.tag.endswith("}t")))


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _find_date_styles(styles: Element) -> list[str]:
    is_date_format = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERAL_PATTERN.sub("", custom_format.get("formatCode", ""))
        is_date_format[custom_format.get("numFmtId")] = bool(
            re.search("[dmyhs]", code, re.IGNORECASE)
        )
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return [
        str(style_id)
        for style_id, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    ]


def _read_xml_part(book: ZipFile, name: str | None) -> Element:
    return fromstring(book.read(name)) if name else Element("absent")


def _read_relationships(book: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as ``{relationship ID: (type, path in the archive)}``."""
    part_dir, name = posixpath.split(part)
    return {
        relationship.get("Id"): (
            posixpath.basename(relationship.get("Type")),
            posixpath.normpath(
                posixpath.join(part_dir, relationship.get("Target"))
            ).lstrip("/"),
        )
        for relationship in _read_xml_part(
            book, posixpath.join(part_dir, "_rels", f"{name}.rels")
        )
    }
