"""Expected query results for a data directory, computed without Spark.

Each query is compared against its reference SQL if available, and otherwise against the method of
the same name. Approximate results are checked against their error bounds by ``verify_`` methods.
"""

import json
import math
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from pricelens import tables
from pricelens.queries import sql
from tests import brute_force
from tests.builders import make_arrow_table
from tests.compare import assert_same_rows, read_inputs, run_sql

_PER_DOLLAR_KEY = tables.FCT_NUTRITION_PER_DOLLAR.key
_PER_DOLLAR_KEY_DDL = ", ".join(
    f"{name} {tables.FCT_NUTRITION_PER_DOLLAR.columns[name]}"
    for name in _PER_DOLLAR_KEY
)
_PUBLISHED_TABLES = (
    *tables.LOOKUPS,
    tables.FCT_BLS_PRICES,
    tables.FCT_FMAP_PRICES,
    tables.DIM_NUTRITION,
    tables.FCT_NUTRITION_PER_DOLLAR,
    tables.FCT_BLS_FORECAST,
)


class ExpectedResults:
    def __init__(self, data_dir: Path):
        self.inputs = read_inputs(data_dir)

    def verify(self, name: str, actual: pa.Table) -> None:
        assert actual.num_rows > 0
        if name in sql.names():
            assert_same_rows(actual, self.sql(name))
        elif hasattr(self, f"verify_{name}"):
            getattr(self, f"verify_{name}")(actual)
        else:
            assert_same_rows(actual, getattr(self, name)())

    def sql(self, name: str, **input_overrides: pa.Table) -> pa.Table:
        return run_sql(name, self.inputs | input_overrides)

    @cached_property
    def landed_records(self) -> pa.Table:
        return brute_force.read_worksheet_records(self.inputs["price_workbooks"])

    @cached_property
    def all_records(self) -> pa.Table:
        return pa.concat_tables([self.inputs["raw_prices_fmap"], self.landed_records])

    @cached_property
    def newest_raw_tables(self) -> dict[str, pa.Table]:
        latest = {
            n: _filter_latest_files(self.inputs[n])
            for n in ("food_pages", "series_responses")
        }
        return {
            "raw_nutrition": self.sql("stream_ingest_food_pages", **latest),
            "raw_prices_bls": self.sql("load_series_responses", **latest),
            "raw_prices_fmap": self.landed_records,
        }

    @cached_property
    def merged_inputs(self) -> dict[str, pa.Table]:
        """Inputs for a full rebuild equivalent to incrementally merging all landed files."""

        def append_landed(table_name: str, query_name: str) -> pa.Table:
            base = self.inputs[table_name]
            new = self.sql(query_name)
            return pa.concat_tables(
                [base, new.select(base.column_names).cast(base.schema)]
            )

        records = sorted(
            self.load_lookups().to_pylist(), key=lambda row: row["source_file"]
        )
        crosswalk_rows = [
            row for row in records if row["lookup_name"] == "category_crosswalk"
        ]
        lookup_rows = [*self.inputs["bls_series_items"].to_pylist(), *records]
        labels = {
            row["series_id"]: row for row in lookup_rows if row["series_id"] is not None
        }
        return {
            "raw_nutrition": append_landed("raw_nutrition", "last_listed_foods"),
            "raw_prices_bls": append_landed("raw_prices_bls", "load_series_responses"),
            "raw_prices_fmap": self.all_records,
            "category_crosswalk": make_arrow_table(
                tables.CATEGORY_CROSSWALK, crosswalk_rows
            ),
            "bls_series_items": make_arrow_table(
                tables.BLS_SERIES_ITEMS, list(labels.values())
            ),
        }

    def load_with_quarantine(self) -> pa.Table:
        sources = {
            "nutrition": ("food_pages", lambda page: len(page.get("foods") or [])),
            "bls": ("series_responses", _count_observations),
            "fmap": ("price_workbooks", None),
        }
        files = []
        for source, (archive, count_fn) in sources.items():
            for name, content in zip(*self.inputs[archive].to_pydict().values()):
                try:
                    n_rows = (
                        count_fn(json.loads(content))
                        if count_fn
                        else _count_records(content)
                    )
                    files.append((source, name, "loaded", n_rows))
                except (ValueError, zipfile.BadZipFile):
                    size_bytes = len(content.encode() if count_fn else content)
                    files.append((source, name, "quarantined", 0, size_bytes))
        status_ddl = "state string, row_count bigint, quarantined_bytes bigint"
        return make_arrow_table(
            f"source string, source_file string, {status_ddl}", files
        )

    def verify_load_with_quarantine(self, actual: pa.Table) -> None:
        assert_same_rows(actual.drop("reason"), self.load_with_quarantine())
        assert all(
            bool(row["reason"]) == (row["state"] != "loaded")
            for row in actual.to_pylist()
        )

    def merge_series_labels(self) -> pa.Table:
        before, after = (
            _index_by_key(inputs["bls_series_items"], ["series_id"])
            for inputs in (self.inputs, self.merged_inputs)
        )
        prices = self.sql("fct_bls_prices", **self.merged_inputs).to_pylist()
        priced_keys = {(row["series_id"],) for row in prices}
        rows = []
        for row in [*prices, *(after[key] for key in after.keys() - priced_keys)]:
            old, new = (
                lookup.get((row["series_id"],), {}) for lookup in (before, after)
            )
            change = "inserted" if not old else "unchanged" if old == new else "updated"
            previous = {
                "previous_label": old.get("item_label"),
                "previous_unit": old.get("unit"),
            }
            rows.append({**row, **previous, "change": change if new else "unlisted"})
        change_ddl = "previous_label string, previous_unit string, change string"
        return make_arrow_table(f"{tables.FCT_BLS_PRICES.ddl}, {change_ddl}", rows)

    def merge_foods_to_ranking(self) -> pa.Table:
        foods = {"raw_nutrition": self.merged_inputs["raw_nutrition"]}
        before = _index_by_key(self.sql("fct_nutrition_per_dollar"), _PER_DOLLAR_KEY)
        after = _index_by_key(
            self.sql("fct_nutrition_per_dollar", **foods), _PER_DOLLAR_KEY
        )
        profile = _index_by_key(
            self.sql("dim_nutrition", **foods), tables.CATEGORY_NUTRIENT_KEY
        )
        metrics = ("amount_per_100g", "amount_per_dollar", "nutrient_rank")
        rows = []
        for key in before | after:
            old, new = before.get(key, {}), after.get(key, {})
            change_flags = {
                "inserted": not old,
                "deleted": not new,
                "revalued": old.get("amount_per_100g") != new.get("amount_per_100g"),
                "reranked": old.get("nutrient_rank") != new.get("nutrient_rank"),
            }
            change = next(filter(change_flags.get, change_flags), "unchanged")
            n_foods = (
                profile[new["fdc_food_category"], *key[-2:]]["n_foods"] if new else None
            )
            rows.append(
                (
                    *key,
                    n_foods,
                    *map(new.get, metrics),
                    *map(old.get, metrics[1:]),
                    change,
                )
            )
        return make_arrow_table(
            f"{_PER_DOLLAR_KEY_DDL}, n_foods bigint, amount_per_100g decimal(38,9), "
            "amount_per_dollar decimal(38,9), nutrient_rank bigint, previous_amount decimal(38,9), "
            "previous_rank bigint, change string",
            rows,
        )

    def merge_daily_delivery(self) -> pa.Table:
        def iter_snapshots(table: tables.Table) -> Iterator[dict]:
            for inputs in (self.inputs, self.merged_inputs):
                is_lookup = table in tables.LOOKUPS
                rows = (
                    inputs[table.name] if is_lookup else self.sql(table.name, **inputs)
                )
                compare_columns = [
                    name for name in table.columns if name != "nutrient_name"
                ]
                yield _index_by_key(rows.select(compare_columns), table.key)

        gates = ("quality_gate_staging", "quality_gate_analytics")
        checks = (
            row
            for gate in gates
            for row in self.sql(gate, **self.merged_inputs).to_pylist()
        )
        failures = Counter(
            check["table_name"] for check in checks if not check["passed"]
        )
        old_prices, new_prices = (
            {
                tuple({**r, "is_latest": 0}.values())
                for r in snapshot.values()
                if r["month_date"]
            }
            for snapshot in iter_snapshots(tables.FCT_BLS_PRICES)
        )
        rows = []
        for table in _PUBLISHED_TABLES:
            before, after = iter_snapshots(table)
            updated = {key for key in after if before.get(key) != after[key]}
            if table is tables.FCT_BLS_FORECAST:
                updated = {price[:1] for price in old_prices ^ new_prices}
            matched = before.keys() & after.keys()
            counts = (
                len(after) - len(matched),
                len(updated & matched),
                len(before) - len(matched),
            )
            rows.append((table.name, len(after), *counts, failures[table.name]))
        return make_arrow_table(
            "table_name string, row_count bigint, inserted_rows bigint, updated_rows bigint, "
            "deleted_rows bigint, failed_checks bigint",
            rows,
        )

    def scan_workbook_cells(self) -> pa.Table:
        return brute_force.read_workbook_cells(self.inputs["price_workbooks"])

    def load_price_workbooks(self) -> pa.Table:
        counts = [
            len(json.loads(text))
            for text in self.landed_records["raw_json"].to_pylist()
        ]
        return self.landed_records.append_column("field_count", [counts])

    def stream_ingest_workbooks(self) -> pa.Table:
        return self.sql("stg_prices_fmap", raw_prices_fmap=self.landed_records)

    def load_lookups(self) -> pa.Table:
        return brute_force.read_lookup_records(self.inputs["lookup_files"])

    def load_dry_run(self) -> pa.Table:
        def count_files(archive: str, suffix: str) -> int:
            return pc.sum(
                pc.ends_with(self.inputs[archive]["source_file"], suffix)
            ).as_py()

        foods, bls_rows = map(self.sql, ["load_food_pages", "load_series_responses"])
        records = self.landed_records
        return make_arrow_table(
            "source string, table_name string, file_count bigint, row_count bigint",
            [
                (
                    "nutrition",
                    "raw_nutrition",
                    count_files("food_pages", ".json"),
                    len(foods),
                ),
                (
                    "bls",
                    "raw_prices_bls",
                    count_files("series_responses", ".json"),
                    len(bls_rows),
                ),
                (
                    "fmap",
                    "raw_prices_fmap",
                    count_files("price_workbooks", ".xlsx"),
                    len(records),
                ),
            ],
        )

    def load_raw_tables(self) -> pa.Table:
        return make_arrow_table(
            "source string, table_name string, file_count bigint, rows_before bigint, "
            "rows_after bigint, replaced boolean",
            [
                (source, table, n_files, len(self.inputs[table]), n_rows, True)
                for source, table, n_files, n_rows in zip(
                    *self.load_dry_run().to_pydict().values()
                )
            ],
        )

    def daily_refresh(self) -> pa.Table:
        raw_tables = self.newest_raw_tables
        row_counts = {name: len(rows) for name, rows in raw_tables.items()}
        for row in self.sql("build_analytics", **raw_tables).to_pylist():
            row_counts[row["table_name"]] = row["row_count"]
        gates = ("quality_gate_staging", "quality_gate_analytics")
        checks = [
            check
            for gate in gates
            for check in self.sql(gate, **raw_tables).to_pylist()
        ]
        total = Counter(check["table_name"] for check in checks)
        failures = Counter(
            check["table_name"] for check in checks if not check["passed"]
        )
        return make_arrow_table(
            "table_name string, row_count bigint, check_count bigint, failed_checks bigint, "
            "run_passed boolean",
            [
                (name, n, total[name], failures[name], not failures)
                for name, n in row_counts.items()
            ],
        )

    def daily_refresh_resume(self) -> pa.Table:
        rows = self.sql("fct_nutrition_per_dollar", **self.newest_raw_tables)
        metrics = ["amount_per_100g", "amount_per_dollar", "nutrient_rank"]
        return rows.select(
            [*_PER_DOLLAR_KEY, "mean_unit_value", "fdc_food_category", *metrics]
        )

    def merge_area_prices(self) -> pa.Table:
        before = _index_by_key(self.sql("fct_fmap_prices"), tables.AREA_MONTH_KEY)
        after = self.sql("fct_fmap_prices", raw_prices_fmap=self.all_records)
        rows = []
        for key, row in _index_by_key(after, tables.AREA_MONTH_KEY).items():
            old = before.get(key, {})
            change = "inserted" if not old else "unchanged" if old == row else "updated"
            rows.append((*row.values(), old.get("mean_unit_value"), change))
        change_ddl = "previous_unit_value decimal(38,9), change string"
        return make_arrow_table(f"{tables.FCT_FMAP_PRICES.ddl}, {change_ddl}", rows)

    def merge_nutrition_per_dollar(self) -> pa.Table:
        before = _index_by_key(self.sql("fct_nutrition_per_dollar"), _PER_DOLLAR_KEY)
        after = self.sql("fct_nutrition_per_dollar", raw_prices_fmap=self.all_records)
        rows = []
        for key, row in _index_by_key(after, _PER_DOLLAR_KEY).items():
            old = before.get(key, {})
            price_changed = old.get("mean_unit_value") != row["mean_unit_value"]
            if price_changed or old["nutrient_rank"] != row["nutrient_rank"]:
                change = (
                    "inserted"
                    if not old
                    else "repriced" if price_changed else "reranked"
                )
                metrics = ("amount_per_dollar", "nutrient_rank")
                rows.append(
                    (*key, change, *map(row.get, metrics), *map(old.get, metrics))
                )
        return make_arrow_table(
            f"{_PER_DOLLAR_KEY_DDL}, change string, amount_per_dollar decimal(38,9), "
            "nutrient_rank bigint, previous_amount decimal(38,9), previous_rank bigint",
            rows,
        )

    def rebuild_after_crosswalk_change(self) -> pa.Table:
        old_crosswalk = self.inputs["category_crosswalk"]
        new_crosswalk = self.load_lookups().filter(
            pc.field("lookup_name") == "category_crosswalk"
        )
        mappings, ranks = [], []
        for crosswalk in (
            old_crosswalk,
            new_crosswalk.select(old_crosswalk.column_names),
        ):
            columns = (
                crosswalk.select(["fmap_efpg_code", "fdc_food_category"])
                .to_pydict()
                .values()
            )
            mappings.append(dict(zip(*columns)))
            ranks.append(defaultdict(dict))
            rows = self.sql("fct_nutrition_per_dollar", category_crosswalk=crosswalk)
            for key, row in _index_by_key(rows, _PER_DOLLAR_KEY).items():
                ranks[-1][row["efpg_code"]][key] = row["nutrient_rank"]
        changes = []
        for code in mappings[0] | mappings[1]:
            old, new = (mapping.get(code) for mapping in mappings)
            before, after = (ranks_by_code[code] for ranks_by_code in ranks)
            matched_status = "same" if old == new else "remapped"
            change = (
                "added" if old is None else "removed" if new is None else matched_status
            )
            n_reranked = sum(
                after.get(key, rank) != rank for key, rank in before.items()
            )
            changes.append(
                (code, old, new, change, len(before), len(after), n_reranked)
            )
        return make_arrow_table(
            "efpg_code bigint, old_category string, new_category string, change string, "
            "old_rows bigint, new_rows bigint, reranked_rows bigint",
            changes,
        )

    def fill_missing_area_prices(self) -> pa.Table:
        return brute_force.impute_missing_prices(self.sql("usable_prices"))

    def verify_dim_nutrition_approx(self, actual: pa.Table) -> None:
        metric = "amount_per_100g"
        assert_same_rows(actual.drop(metric), self.sql("dim_nutrition").drop(metric))
        groups = _group_by_key(
            self.sql("food_nutrient_values"), tables.CATEGORY_NUTRIENT_KEY, metric
        )
        for key, row in _index_by_key(actual, tables.CATEGORY_NUTRIENT_KEY).items():
            assert row[metric] in _quantile_neighborhood(groups[key], Fraction(1, 2))

    def verify_area_price_quantiles_approx(self, actual: pa.Table) -> None:
        is_metro = (pc.field("region_code") > 4) & pc.field("efpg_code").is_valid()
        key_columns = ["efpg_code", "month_date"]
        groups = _group_by_key(
            self.sql("stg_prices_fmap").filter(is_metro), key_columns, "mean_unit_value"
        )
        rows = _index_by_key(actual, key_columns)
        assert rows.keys() == groups.keys()
        for key, row in rows.items():
            assert row["area_count"] == len(groups[key])
            assert row["p10"] <= row["p50"] <= row["p90"]
            for percent in (10, 50, 90):
                assert row[f"p{percent}"] in _quantile_neighborhood(
                    groups[key], Fraction(percent, 100)
                )

    def verify_distinct_keys_approx(self, actual: pa.Table) -> None:
        rows = _index_by_key(actual, ["table_name", "load_date"])
        for name, key in [("raw_nutrition", "fdc_id"), ("raw_prices_bls", "series_id")]:
            raw = self.inputs[name]
            daily_keys = raw.select([key]).append_column(
                "day", raw["loaded_at"].cast("date32")
            )
            seen_keys = set()
            for (day,), keys in sorted(_group_by_key(daily_keys, ["day"], key).items()):
                row = rows.pop((name, day))
                distinct_keys = set(keys) - {None}
                seen_keys |= distinct_keys
                assert row["row_count"] == len(keys)
                assert abs(row["day_keys"] - len(distinct_keys)) <= max(
                    2, len(distinct_keys) / 20
                )
                assert abs(row["total_keys"] - len(seen_keys)) <= max(
                    2, len(seen_keys) / 20
                )
        assert not rows

    def verify_crosswalk_suggestions(self, actual: pa.Table) -> None:
        unmapped = self.sql("crosswalk_coverage").filter(
            pc.field("status") == "unmapped"
        )
        assert set(actual["efpg_code"].to_pylist()) == set(
            unmapped["efpg_code"].to_pylist()
        )
        categories = self.sql("stg_nutrition")["food_category"].to_pylist()
        assert set(actual["suggested_category"].drop_null().to_pylist()) <= set(
            categories
        )
        assert all(0 < score <= 1 for score in actual["score"].drop_null().to_pylist())


def _index_by_key(table: pa.Table, key_columns: Sequence[str]) -> dict[tuple, dict]:
    rows = {tuple(row[name] for name in key_columns): row for row in table.to_pylist()}
    assert len(rows) == table.num_rows
    return rows


def _group_by_key(
    table: pa.Table, key_columns: Sequence[str], value_column: str
) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in table.to_pylist():
        groups[tuple(row[name] for name in key_columns)].append(row[value_column])
    return groups


def _quantile_neighborhood(values: list, quantile: Fraction) -> list:
    """Return the values within a 1% rank error (rounded up) of the exact quantile."""
    rank = math.ceil(quantile * len(values))
    tolerance = math.ceil(len(values) / 100)
    return sorted(values)[max(0, rank - 1 - tolerance) : rank + tolerance]


def _filter_latest_files(archive: pa.Table) -> pa.Table:
    names = sorted(n for n in archive["source_file"].to_pylist() if n.endswith(".json"))
    latest = {re.sub(r"\d{8}T\d{6}Z", "", name, count=1): name for name in names}
    return archive.filter(pc.field("source_file").isin(list(latest.values())))


def _count_observations(response: dict) -> int:
    series_list = (response.get("Results") or {}).get("series") or []
    return sum(len(series.get("data") or []) for series in series_list if series)


def _count_records(workbook: bytes) -> int:
    archive = pa.table({"source_file": ["any.xlsx"], "content": [workbook]})
    return len(brute_force.read_worksheet_records(archive))
