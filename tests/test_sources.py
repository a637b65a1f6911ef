"""Tests for reading landing files. The malformed files are synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.errors import PySparkException

from pricelens import tables
from pricelens.plans.audits import audit_payloads
from pricelens.sources import workbooks
from pricelens.sources.archive import to_landing_files, restore_files
from pricelens.sources.feeds import FOOD_PAGES, SERIES_RESPONSES
from pricelens.sources.landing import scan_files
from pricelens.sources.sinks import read_json_landing, write_json_landing
from tests.builders import (
    FIRST_LOAD_TIME,
    make_df,
    make_sheet_xml,
    make_workbook,
    write_files,
)
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def files(spark):
    def make_files_df(**contents):
        rows = [
            (name, c.encode() if isinstance(c, str) else c)
            for name, c in contents.items()
        ]
        return to_landing_files(
            make_df(spark, "source_file string, content binary", rows)
        )

    return make_files_df


def parse_records(df):
    return [
        (index, json.loads(text))
        for index, text in collect_sorted_rows(df, "row_index", "raw_json")
    ]


def test_food_page_elements_are_preserved(files):
    foods = [
        {"fdcId": 2**63 - 1, "é": [None, "{x"]},
        {"fdcId": [1]},
        None,
        "12",
        12,
        "[",
        [],
    ]
    df = FOOD_PAGES.parse(files(page=json.dumps({"foods": foods}), none="{}"))
    actual = collect_sorted_rows(df, "position", "fdc_id", "raw_json")
    assert [json.loads(payload) for _, _, payload in actual] == foods
    assert [fdc_id for _, fdc_id, _ in actual] == [2**63 - 1, *[None] * 6]


def test_unquoted_numbers_are_loaded_verbatim(files):
    page = '{"foods": [{"fdcId": 1, "big": 1e400, "name": "a\ufdd0b", "n": [2.50]}]}'
    expected = '{"fdcId":1,"big":1e400,"name":"a\ufdd0b","n":[2.50]}'
    assert collect_sorted_rows(FOOD_PAGES.parse(files(page=page)), "raw_json") == [
        (expected,)
    ]

    response = (
        '{"Results": {"series": [{"data": [{"value": 2.50, "footnotes": [1.10]}]}]}}'
    )
    df = SERIES_RESPONSES.parse(files(response=response))
    assert collect_sorted_rows(df, "value", "footnotes") == [("2.50", "[1.10]")]


def test_type_mismatch_does_not_drop_other_observations(files):
    observations = [
        {"value": " 2.050", "footnotes": [{}]},
        7,
        {"value": "1", "footnotes": "none"},
    ]
    response = {"Results": {"series": [{"seriesID": "A", "data": observations}, None]}}
    df = SERIES_RESPONSES.parse(files(response=json.dumps(response)))
    assert collect_sorted_rows(df, "series_id", "value", "footnotes") == [
        ("A", None, "[]"),
        ("A", " 2.050", "[{}]"),
        ("A", "1", '"none"'),
    ]


@pytest.mark.parametrize(
    "content", ['{"foods": [', "{} {}", "[{}]", " ", "null", b'{"a": "\xff"}']
)
def test_malformed_json_fails_load_but_not_audit(files, content):
    files_df = files(**{"bad.json": content})
    with pytest.raises(PySparkException, match="malformed file bad.json"):
        FOOD_PAGES.parse(files_df).count()
    assert collect_sorted_rows(
        audit_payloads(files_df, files_df, files_df), "source", "state", "status"
    ) == [
        ("bls", "malformed", None),
        ("fmap", "ignored", None),
        ("nutrition", "malformed", None),
    ]


def test_parses_all_cell_types(files):
    cells = {
        '<c t="s"><v>1</v></c>': ("text", None, " Rich & <b>\r"),
        '<c t="inlineStr"><is><t/></is></c>': ("text", None, ""),
        '<c t="str"><f>A1</f><v>cached</v></c>': ("text", None, "cached"),
        '<c t="str"><f>A1</f><v></v></c>': ("text", None, ""),
        '<c t="str"><f>A1</f><v>a_x000D_b</v></c>': ("text", None, "a\rb"),
        '<c s="4"><v>45360</v></c>': ("date", None, "2024-03-09 00:00:00"),
        '<c s="3"><f>1/2</f><v>0.5</v></c>': ("number", 0.5, None),
        '<c t="b"><v>0</v></c>': ("boolean", None, "false"),
        '<c t="e"><v>#DIV/0!</v></c>': ("error", None, "#DIV/0!"),
        '<c s="1"><v>45360</v></c>': ("date", None, "2024-03-09 00:00:00"),
        '<c s="2"><v>45360.7499999999</v></c>': ("date", None, "2024-03-09 18:00:00"),
        '<c s="1"><v>59</v></c>': ("date", None, "1900-02-28 00:00:00"),
        '<c t="d"><v>2024-03-09T01:02:03.4</v></c>': (
            "date",
            None,
            "2024-03-09 01:02:03",
        ),
    }
    shared_strings = (
        "<si><t>unused</t></si>"
        "<si><r><t> Rich &amp; </t></r><r><t>&lt;b&gt;_x000D_</t></r><rPh><t>guide</t></rPh></si>"
    )
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
        '<xf numFmtId="31"/></cellXfs>'
    )
    row_xml = (
        f'<row r="3">{"".join(cells)}<c r="Z3" s="1"/><c r="AB3"><v>1</v></c></row>'
    )
    cells_df = workbooks.scan_workbook_cells(
        files(book=make_workbook({"S": row_xml}, shared_strings, styles))
    )
    assert collect_sorted_rows(cells_df.drop("source_file", "sheet_name")) == [
        *((3, column, *cell) for column, cell in enumerate(cells.values(), start=1)),
        (3, 28, "number", 1.0, None),
    ]

    day_one_xml = '<row><c s="1"><v>1</v></c></row>'
    workbook_1904 = make_workbook(
        {"S": day_one_xml}, styles=styles, settings='<workbookPr date1904="1"/>'
    )
    (cell,) = workbooks.scan_workbook_cells(files(book=workbook_1904)).collect()
    assert cell.text_value == "1904-01-02 00:00:00"


def test_worksheet_records_handle_ragged_rows_and_duplicate_headers(files):
    rows = [
        ["A", None, "A", 2016],
        [1.0],
        [1, None, '["2"]'],
        [],
        [None, True, None, 1e21, 4e-05],
    ]
    workbook = make_workbook(
        {"S": make_sheet_xml(rows), "Header": make_sheet_xml([["A"]]), "Empty": ""}
    )
    records_df = workbooks.worksheet_records(files(book=workbook))
    assert parse_records(records_df) == [
        (1, {"A": 1}),
        (2, {"col_1": None, "A": '["2"]'}),
        (3, {}),
        (4, {"col_1": True, "A": None, "2016": 10**21, "col_4": 4e-05}),
    ]
    assert collect_sorted_rows(records_df.filter("row_index < 3"), "raw_json")[0] == (
        '{"A":1}',
    )


def test_sheet_without_first_row_has_no_headers(files):
    workbook = make_workbook({"S": make_sheet_xml([[], [], ["x"]]) + '<row r="4"/>'})
    actual = parse_records(workbooks.worksheet_records(files(book=workbook)))
    assert actual == [(1, {}), (2, {"col_0": "x"}), (3, {})]


@pytest.mark.parametrize("prefix", ["", "x:"])
@pytest.mark.parametrize("numbered", [True, False])
def test_sheet_parsing_is_independent_of_block_size(files, prefix, numbered):
    def make_row_xml(n):
        row_attr = f' r="{n}"' if numbered else ""
        return f'<row{row_attr}><c t="s"><v>{n}</v></c><c><v>{n}</v></c></row>'

    xml = "".join(make_row_xml(n) for n in range(1, 120) if n % 7)
    xml = xml.replace("<", f"<{prefix}").replace(f"<{prefix}/", f"</{prefix}")
    shared_strings = "".join(f"<si><t>text {n}</t></si>" for n in range(120))
    files_df = files(book=make_workbook({"S": xml}, shared_strings, prefix=prefix))
    assert workbooks.scan_workbooks(files_df, block_bytes=40).count() > 50
    for read in (workbooks.worksheet_records, workbooks.scan_workbook_cells):
        assert collect_sorted_rows(
            read(files_df, block_bytes=40)
        ) == collect_sorted_rows(read(files_df))


@pytest.mark.parametrize(
    "content", [b"PK", make_workbook({"S": "<row>"})], ids=["zip", "xml"]
)
def test_malformed_workbook_error_includes_file_name(files, content):
    with pytest.raises(PySparkException, match="malformed file book"):
        workbooks.worksheet_records(files(book=content)).count()


def test_archive_round_trips_through_directory(spark, files, tmp_path):
    archive_df = files(
        **{"a 100%25+b [1] {é}.gz": b"\x00\xff", "_a.json": "{}", ".b": ""}
    )
    restore_dir = str(tmp_path / "a folder 5%")
    restore_files(archive_df, restore_dir)
    restore_files(archive_df, restore_dir)
    assert collect_sorted_rows(scan_files(spark, restore_dir)) == collect_sorted_rows(
        archive_df
    )


def test_restore_rejects_path_traversal(files, tmp_path):
    with pytest.raises(PySparkException, match="not a base name"):
        restore_files(files(**{"../escape": "x"}), str(tmp_path / "inside"))


def test_export_is_lossless_and_overwrites_previous_export(spark, tmp_path):
    payloads = ['{"a":  "é\\n"}\r\n', "", "not JSON \N{LINE SEPARATOR}\x00\N{BREAD}"]
    foods = zip([2**63 - 1, None, None], payloads)
    df = make_df(
        spark,
        tables.RAW_NUTRITION,
        [("f", *food, FIRST_LOAD_TIME) for food in foods] * 2,
    )
    export_dir = str(tmp_path / "export")
    write_json_landing(df.limit(1), export_dir)
    write_json_landing(df, export_dir)
    with pytest.raises(PySparkException):
        write_json_landing(df.filter("raise_error('lost') IS NULL"), export_dir)
    assert collect_sorted_rows(
        read_json_landing(spark, export_dir, tables.RAW_NUTRITION.ddl)
    ) == collect_sorted_rows(df)
    assert spark.read.json(export_dir).count() == 6
    assert spark.read.json(str(tmp_path), recursiveFileLookup=True).count() == 6


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_json_landing(spark.range(1), write_files(tmp_path, {"notes.txt": "keep"}))
