"""Tests for streaming with restarts, late-arriving rows, and failed or replayed batches.

The prices, foods and truncated file are synthetic.
"""

import os
import time
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from pricelens import tables
from pricelens.jobs.load import load_raw_tables
from pricelens.plans import marts
from pricelens.sources.feeds import SERIES_RESPONSES
from pricelens.streaming import live_tables
from pricelens.streaming.ingest import (
    incremental_ingest,
    get_ingest_dir,
    start_continuous_ingest,
)
from pricelens.streaming.replay import replay_rows
from tests.builders import (
    FIRST_LOAD_TIME,
    SECOND_LOAD_TIME,
    make_area_record,
    make_food,
    make_food_rows,
    make_df,
    write_landing_files,
    make_nutrient,
    make_observations,
    make_series_response,
    make_worksheet_rows,
)
from tests.compare import count_last_patch_rows, collect_sorted_rows
from tests.faults import SimulatedCrash, crash_before_publish


@pytest.fixture
def items(spark):
    return make_df(spark, tables.BLS_SERIES_ITEMS, [("A", "Eggs", "dozen")])


def test_landing_files_are_ingested_exactly_once_and_feed_live_table(
    warehouse, items, tmp_path
):
    monitor = live_tables.LiveLoadMonitor(warehouse, items)

    def ingest_and_collect():
        incremental_ingest(warehouse, str(tmp_path), SERIES_RESPONSES, FIRST_LOAD_TIME)
        monitor.follow(
            get_ingest_dir(warehouse, tables.RAW_PRICES_BLS)
        ).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(tables.RAW_PRICES_BLS), "source_file", "value"
        )

    assert ingest_and_collect() == []
    write_landing_files(
        tmp_path,
        SERIES_RESPONSES,
        {"b.json": make_series_response(make_observations("A", [1]))},
    )
    assert ingest_and_collect() == [("b.json", "1")]

    write_landing_files(
        tmp_path,
        SERIES_RESPONSES,
        {"a.json": make_series_response(make_observations("B", [-2]))},
    )
    os.utime(tmp_path / "bls" / "a.json", (86_400, 86_400))
    assert (
        ingest_and_collect()
        == ingest_and_collect()
        == [("a.json", "-2"), ("b.json", "1")]
    )
    assert collect_sorted_rows(monitor.read()) == [
        (FIRST_LOAD_TIME.date(), 2, 0, 0, 1, 1)
    ]
    assert sorted(os.listdir(tmp_path / "bls")) == ["a.json", "b.json"]


def test_running_streams_pick_up_new_files(warehouse, items, tmp_path):
    live_table = live_tables.LiveSeriesInflation(warehouse, items)
    live_query = live_table.follow(
        get_ingest_dir(warehouse, live_table.source), every="100 milliseconds"
    )
    ingest_query = start_continuous_ingest(
        warehouse, str(tmp_path), SERIES_RESPONSES, every="1 second"
    )
    try:
        for name, prices in [("b.json", [2, 3]), ("a.json", [2, 4])]:
            response = make_series_response(make_observations("A", prices))
            write_landing_files(tmp_path, SERIES_RESPONSES, {"new.tmp": response})
            (tmp_path / "bls" / "new.tmp").rename(tmp_path / "bls" / name)
            deadline = time.monotonic() + 120
            while collect_sorted_rows(live_table.read(), "price_usd") != [
                (prices[-1],)
            ]:
                assert (
                    ingest_query.isActive
                    and live_query.isActive
                    and time.monotonic() < deadline
                )
                time.sleep(0.2)
    finally:
        ingest_query.stop()
        live_query.stop()


@pytest.mark.parametrize("damaged", ["{", ""])
def test_malformed_file_fails_ingest_and_preserves_existing_table(
    warehouse, tmp_path, damaged
):
    response = make_series_response(make_observations("A", [1]))
    landing_dir = write_landing_files(
        tmp_path, SERIES_RESPONSES, dict.fromkeys(["a.json", "_b.json"], response)
    )
    load_raw_tables(warehouse, landing_dir, FIRST_LOAD_TIME, [SERIES_RESPONSES])
    write_landing_files(tmp_path, SERIES_RESPONSES, {".c.json": damaged})
    with pytest.raises(StreamingQueryException, match="malformed file .c.json"):
        incremental_ingest(warehouse, landing_dir, SERIES_RESPONSES)
    assert warehouse.read(tables.RAW_PRICES_BLS).count() == 2

    write_landing_files(
        tmp_path, SERIES_RESPONSES, {".c.json": response, "d.json": response}
    )
    incremental_ingest(warehouse, landing_dir, SERIES_RESPONSES)
    stored_df = warehouse.spark.table(warehouse.catalog_name(tables.RAW_PRICES_BLS))
    assert collect_sorted_rows(stored_df, "source_file") == [
        (".c.json",),
        ("_b.json",),
        ("a.json",),
        ("d.json",),
    ]


def test_load_monitor_rejects_stream_with_different_checkpoint(
    spark, warehouse, items, tmp_path
):
    raw_df = make_df(
        spark, tables.RAW_PRICES_BLS, make_observations("A", [1] * 4)
    ).coalesce(1)
    monitor = live_tables.LiveLoadMonitor(warehouse, items)
    input_dir = str(tmp_path / "inbox")
    batches = replay_rows(raw_df, input_dir, 2)
    next(batches)
    monitor.follow(input_dir).awaitTermination()

    next(batches)
    checkpoint_dir = Path(
        warehouse.folder(monitor.table).removeprefix("file:"), "_checkpoint"
    )
    checkpoint_dir.rename(checkpoint_dir.with_name("_mislaid"))
    with pytest.raises(StreamingQueryException, match="other saved progress"):
        monitor.follow(input_dir).awaitTermination()
    assert collect_sorted_rows(monitor.read(), "row_count") == [(2,)]


def test_load_monitor_counts_failed_and_replayed_batches_once(
    spark, warehouse, items, tmp_path
):
    raw_df = make_df(
        spark, tables.RAW_PRICES_BLS, make_observations("A", [1] * 9)
    ).coalesce(1)
    monitor = live_tables.LiveLoadMonitor(warehouse, items)
    input_dir = str(tmp_path / "inbox")
    for batch_id in replay_rows(raw_df, input_dir, 3):
        with crash_before_publish(monitor.table), pytest.raises(
            StreamingQueryException
        ):
            monitor.follow(input_dir).awaitTermination()
        monitor.follow(input_dir).awaitTermination()
        monitor.apply(raw_df, batch_id=batch_id)
        assert collect_sorted_rows(monitor.read(), "row_count") == [(3 * batch_id + 3,)]


def test_late_rows_update_inflation_by_load_time_not_arrival_order(
    spark, warehouse, items
):
    live_table = live_tables.LiveSeriesInflation(warehouse, items)
    batches = [
        (
            make_observations("A", [1, 2, None, *[4] * 10, 8], at=SECOND_LOAD_TIME),
            (8, 100, 700),
        ),
        (make_observations("A", [9] * 14, at=FIRST_LOAD_TIME), (8, 100, 300)),
        (
            make_observations(
                "A", [*[None] * 12, 16, "-"], at=SECOND_LOAD_TIME, file="f2"
            ),
            (8, -50, 300),
        ),
    ]
    unaffected_rows = [
        row for series_id in "BCDEFGHIJK" for row in make_observations(series_id, [5])
    ]
    live_table.apply(make_df(spark, live_table.source, unaffected_rows), 0)
    for batch_id, (rows, expected) in enumerate(batches, start=1):
        for _ in range(2):
            live_table.apply(make_df(spark, live_table.source, rows), batch_id)
            actual = collect_sorted_rows(
                live_table.read(), "price_usd", "mom_pct", "yoy_pct"
            )
            assert actual == [*[(5, None, None)] * len(unaffected_rows), expected]


@pytest.mark.parametrize(
    "cut_off_at",
    [tables.FOOD_AMOUNTS, tables.LATEST_FOODS, tables.LIVE_NUTRIENT_PROFILE],
    ids=lambda table: table.name,
)
def test_updated_food_is_retracted_from_old_groups_exactly_once(
    spark, warehouse, cut_off_at
):
    live_table = live_tables.LiveNutrientProfile(warehouse)
    initial_foods = [
        make_food(1, "tea", make_nutrient(1)),
        *(make_food(n, "fish", make_nutrient(9)) for n in (2, 3)),
    ]
    live_table.apply(
        make_df(spark, live_table.source, make_food_rows(initial_foods, "b.json")), 0
    )

    updated_foods = [
        make_food(1, "fish", make_nutrient(5)),
        make_food(2, "fish", make_nutrient(9), data_type="Branded"),
    ]
    stale_rows = make_food_rows([make_food(3, "tea", make_nutrient(7))], "a.json")
    batch_df = make_df(
        spark,
        live_table.source,
        make_food_rows(updated_foods, at=SECOND_LOAD_TIME) + stale_rows,
    )
    with crash_before_publish(cut_off_at), pytest.raises(SimulatedCrash):
        live_table.apply(batch_df, 1)
    live_table.apply(batch_df, 1)
    assert collect_sorted_rows(
        live_table.read(), "food_category", "n_foods", "amount_per_100g"
    ) == [("fish", 2, 5)]


def test_food_update_recomputes_only_old_and_new_categories(spark, warehouse):
    live_table = live_tables.LiveNutrientProfile(warehouse)
    initial_foods = [
        make_food(n, f"category {n % 10}", make_nutrient(n)) for n in range(30)
    ]
    live_table.apply(
        make_df(spark, live_table.source, make_food_rows(initial_foods)), 0
    )

    update_df = make_df(
        spark,
        live_table.source,
        make_food_rows(
            [make_food(3, "category 4", make_nutrient(3))], at=SECOND_LOAD_TIME
        ),
    )
    with patch.object(
        marts, "amount_histogram", wraps=marts.amount_histogram
    ) as histogram_spy:
        live_table.apply(update_df, 1)
    (amounts_df,) = histogram_spy.call_args.args
    assert collect_sorted_rows(amounts_df, "fdc_id") == [
        (3,),
        (4,),
        (13,),
        (14,),
        (23,),
        (24,),
    ]
    patched_tables = (tables.LATEST_FOODS, tables.FOOD_AMOUNTS, live_table.table)
    assert [count_last_patch_rows(warehouse, table) for table in patched_tables] == [
        1,
        2,
        2,
    ]


def test_new_price_reranks_only_affected_month(spark, warehouse):
    crosswalk_df = make_df(
        spark, tables.CATEGORY_CROSSWALK, [("", 1, "cheese"), ("", 2, "cheese")]
    )
    profile_df = make_df(
        spark, tables.DIM_NUTRITION, [("cheese", "203", "Protein", "G", 1, 24)]
    )
    live_table = live_tables.LiveNutritionPerDollar(warehouse, crosswalk_df, profile_df)
    initial_rows = make_worksheet_rows(
        [make_area_record(1, 0, offset, 1) for offset in range(24)], at=SECOND_LOAD_TIME
    )
    live_table.apply(make_df(spark, live_table.source, initial_rows), 0)

    late_rows = make_worksheet_rows(
        [make_area_record(2, 0, 0, 0.5), make_area_record(1, 0, 0, 0.1)],
        at=FIRST_LOAD_TIME,
    )
    with crash_before_publish(live_table.table), pytest.raises(SimulatedCrash):
        live_table.apply(make_df(spark, live_table.source, late_rows), 1)
    live_table.apply(make_df(spark, live_table.source, late_rows), 1)

    january_df = live_table.read().filter("month_date = '2016-01-01'")
    assert collect_sorted_rows(january_df, "nutrient_rank", "amount_per_dollar") == [
        (1, 48),
        (2, 24),
    ]
    assert live_table.read().count() == 25
    assert count_last_patch_rows(warehouse, live_table.table) == 2

    filtered_crosswalk_df = crosswalk_df.filter("fmap_efpg_code = 2")
    restarted_table = live_tables.LiveNutritionPerDollar(
        warehouse, filtered_crosswalk_df, profile_df
    )
    restarted_table.apply(make_df(spark, live_table.source, late_rows), 2)
    assert collect_sorted_rows(restarted_table.read(), "efpg_code") == [(2,)]
