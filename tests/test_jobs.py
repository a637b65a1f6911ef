"""Tests for the batch jobs: reruns, partial failures and preservation of existing data.

The malformed files and invalid prices are synthetic.
"""

import os
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from pricelens import cli, tables
from pricelens.jobs import build, load
from pricelens.jobs.load import audit_load, load_lookups, load_raw_tables
from pricelens.runtime import CHECKPOINT_DIR_SETTING
from pricelens.sources.feeds import FOOD_PAGES, PRICE_WORKBOOKS, SERIES_RESPONSES
from tests.builders import (
    FIRST_LOAD_TIME,
    SECOND_LOAD_TIME,
    make_area_record,
    make_food,
    make_food_page,
    write_landing_files,
    make_nutrient,
    make_observations,
    make_price_workbook,
    make_series_response,
    make_sheet_xml,
    make_workbook,
    write_files,
)
from tests.compare import collect_sorted_rows

PER_DOLLAR = tables.FCT_NUTRITION_PER_DOLLAR
OUTPUT_TABLES = (
    tables.FCT_BLS_PRICES,
    tables.FCT_FMAP_PRICES,
    tables.DIM_NUTRITION,
    PER_DOLLAR,
)
CROSSWALK_HEADER = "fmap_efpg_name,fmap_efpg_code,fdc_food_category,notes\n"


def write_landing(folder):
    pages = {
        "cheese_20250101T000000Z.json": make_food_page(
            make_food(1, "cheese", make_nutrient(99))
        ),
        "cheese_20250102T000000Z.json": make_food_page(
            make_food(2, "cheese", make_nutrient(24))
        ),
    }
    workbooks = {
        "prices.xlsx": make_price_workbook(
            [make_area_record(1, 0, 0, 0.5), make_area_record(2, 0, 0, 0.6)]
        ),
        "supplemental.xlsx": make_price_workbook(
            [make_area_record(1, 0, 1, Price_index_CCD=1.5)]
        ),
    }
    write_landing_files(folder, FOOD_PAGES, pages)
    write_landing_files(folder, PRICE_WORKBOOKS, workbooks)
    write_landing_files(
        folder,
        SERIES_RESPONSES,
        {"a.json": make_series_response(make_observations("A", range(1, 14)))},
    )
    return folder


def write_lookups(folder):
    files = {
        "category_crosswalk.csv": CROSSWALK_HEADER + "hard,1,cheese,\nsoft,2,cheese,\n",
        "bls_series_items.csv": "series_id,item_label,unit\nA,Eggs,dozen\n",
    }
    return write_files(folder, files)


@pytest.fixture
def landing(tmp_path):
    return write_landing(tmp_path / "landing")


@pytest.fixture
def lookups(tmp_path):
    return write_lookups(tmp_path / "lookups")


def get_table_versions(warehouse, *table_defs):
    return [getattr(warehouse.current(table), "number", 0) for table in table_defs]


def read_ranking(warehouse):
    return collect_sorted_rows(
        warehouse.read(PER_DOLLAR), "month_num", "nutrient_rank", "efpg_code"
    )


class TestLoad:
    def test_only_selected_non_empty_feeds_overwrite_tables(
        self, warehouse, landing, tmp_path
    ):
        load_raw_tables(warehouse, str(landing), FIRST_LOAD_TIME)
        second_landing = tmp_path / "again"
        write_landing_files(
            second_landing,
            SERIES_RESPONSES,
            {"b.json": make_series_response(make_observations("B", [1]))},
        )
        write_landing_files(second_landing, FOOD_PAGES, {"nothing.json": "{}"})
        report_df = load_raw_tables(
            warehouse,
            str(second_landing),
            SECOND_LOAD_TIME,
            [FOOD_PAGES, SERIES_RESPONSES],
        )
        assert collect_sorted_rows(report_df) == [
            ("bls", "raw_prices_bls", 1, 13, 1, True),
            ("nutrition", "raw_nutrition", 1, 2, 2, False),
        ]
        assert get_table_versions(warehouse, *tables.RAW_TABLES) == [1, 2, 1]

    @pytest.mark.parametrize("content", ["{", ""])
    def test_malformed_file_leaves_all_tables_unchanged(
        self, warehouse, landing, content
    ):
        write_landing_files(landing, SERIES_RESPONSES, {"cut off.json": content})
        with pytest.raises(PySparkException, match="malformed file cut off.json"):
            load_raw_tables(warehouse, str(landing), FIRST_LOAD_TIME)
        assert get_table_versions(warehouse, *tables.RAW_TABLES) == [0, 0, 0]

    def test_dry_run_lists_feeds_without_files(self, spark, tmp_path):
        report_df = audit_load(
            spark, write_landing_files(tmp_path, FOOD_PAGES, {"page.json.tmp": "{"})
        )
        assert collect_sorted_rows(report_df, "file_count", "row_count") == [(0, 0)] * 3

    def test_load_lookups_is_idempotent(self, warehouse, lookups):
        first_load_rows = collect_sorted_rows(load_lookups(warehouse, lookups))
        assert len(first_load_rows) == 3
        assert collect_sorted_rows(load_lookups(warehouse, lookups)) == first_load_rows

    def test_empty_lookups_overwrite_tables(self, warehouse, lookups, tmp_path):
        load_lookups(warehouse, lookups)
        empty_lookups = write_files(
            tmp_path / "emptied", {"category_crosswalk.csv": CROSSWALK_HEADER}
        )
        assert load_lookups(warehouse, empty_lookups).isEmpty()

    def test_superseded_file_is_not_read(self, warehouse, landing):
        with patch.object(load, "read_files", wraps=load.read_files) as read_files_spy:
            load_raw_tables(
                warehouse, str(landing), FIRST_LOAD_TIME, [FOOD_PAGES], newest_only=True
            )
        ((listing_df,),) = (call.args for call in read_files_spy.call_args_list)
        assert "content" not in listing_df._jdf.queryExecution().analyzed().toString()
        assert collect_sorted_rows(listing_df, "source_file") == [
            ("cheese_20250102T000000Z.json",)
        ]

    def test_quarantines_entire_malformed_files_and_loads_valid_files(
        self, warehouse, tmp_path
    ):
        corrupt_workbook = make_workbook(
            {"Data": make_sheet_xml([["A"], [1]]), "Torn": "<row>"}
        )
        page = make_food_page(make_food(1, "tea"), make_food(1, "tea"))
        write_landing_files(
            tmp_path,
            FOOD_PAGES,
            {"whole.tmp": page, "cut.json": page[:-9], "none.json": "{}"},
        )
        write_landing_files(
            tmp_path,
            SERIES_RESPONSES,
            {"empty.json": "", "latin.json": b'{"a": "\xe9"}'},
        )
        write_landing_files(tmp_path, PRICE_WORKBOOKS, {"torn.xlsx": corrupt_workbook})
        for _ in range(2):
            report_df = load.load_with_quarantine(
                warehouse, str(tmp_path), FIRST_LOAD_TIME
            )
            assert collect_sorted_rows(report_df.drop("reason")) == [
                ("bls", "empty.json", "quarantined", 0, 0),
                ("bls", "latin.json", "quarantined", 0, 10),
                ("fmap", "torn.xlsx", "quarantined", 0, len(corrupt_workbook)),
                ("nutrition", "cut.json", "quarantined", 0, len(page) - 9),
                ("nutrition", "none.json", "loaded", 0, None),
                ("nutrition", "whole.tmp", "loaded", 2, None),
            ]
        assert warehouse.read(tables.RAW_PRICES_FMAP).isEmpty()
        quarantined_df = warehouse.read(tables.QUARANTINE).filter(
            "source = 'fmap' AND reason != ''"
        )
        assert collect_sorted_rows(quarantined_df, "content") == [(corrupt_workbook,)]


@pytest.fixture
def leaves_no_scratch(spark, monkeypatch):
    """Assert that each CLI command leaves the checkpoint directory listing unchanged."""
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    original_main = cli.main

    def run_and_check_cleanup(argv):
        entries_before = set(os.listdir(checkpoint_dir))
        exit_code = original_main(argv)
        assert set(os.listdir(checkpoint_dir)) == entries_before
        return exit_code

    monkeypatch.setattr(cli, "main", run_and_check_cleanup)


@pytest.mark.usefixtures("leaves_no_scratch")
def test_cli_reports_failure_in_exit_code(warehouse, landing, lookups):
    warehouse_args = ["--warehouse", warehouse.root, "--namespace", warehouse.namespace]
    write_landing_files(
        landing,
        SERIES_RESPONSES,
        {"b.json": make_series_response(make_observations("unlisted", [1]))},
    )
    assert (
        cli.main(["load", *warehouse_args, "--landing", str(landing), "--dry-run"]) == 0
    )
    assert warehouse.current(tables.RAW_PRICES_BLS) is None
    assert cli.main(["load", *warehouse_args, "--landing", str(landing)]) == 0
    assert cli.main(["build", *warehouse_args, "--lookups", lookups]) == 0
    assert cli.main(["check", *warehouse_args]) == 1
    assert cli.main(["forecast", *warehouse_args, "--min-train", "14"]) == 1
    assert cli.main(["forecast", *warehouse_args]) == 0
    assert collect_sorted_rows(
        warehouse.read(tables.FCT_BLS_FORECAST), "item_label"
    ) == [("Eggs",)]


def test_audit_lists_all_files_and_fails_on_malformed_file(spark, tmp_path, capsys):
    files = {f"{n}.json.tmp": "{" for n in range(60)} | {
        "_b.json": "{}",
        "empty.json": "",
    }
    assert (
        cli.main(
            ["audit", "--landing", write_landing_files(tmp_path, FOOD_PAGES, files)]
        )
        == 1
    )
    _, *lines = capsys.readouterr().out.splitlines()
    states = {
        name: state for _, name, _, state, *_ in (line.split("\t") for line in lines)
    }
    assert states.keys() == files.keys()
    assert (states["_b.json"], states["empty.json"]) == ("ready", "malformed")
