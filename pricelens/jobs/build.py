"""Publish the staging views and the analytics tables from the raw tables and the lookups."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from pricelens import tables
from pricelens.operators.frames import count_rows_by_frame, union_all, with_constants
from pricelens.plans import marts, staging
from pricelens.runtime import run_concurrently, materialize
from pricelens.sources.warehouse import Warehouse
from pricelens.tables import Table


@dataclass(frozen=True)
class Model:
    """A transformation and its input tables or views. Published as a view if ``table`` is None."""

    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    table: Table | None = None

    @property
    def name(self) -> str:
        return self.plan.__name__


STAGING_VIEWS = (
    Model(staging.stg_nutrition, ("raw_nutrition",)),
    Model(staging.stg_prices_bls, ("raw_prices_bls", "bls_series_items")),
    Model(staging.stg_prices_fmap, ("raw_prices_fmap",)),
    Model(staging.stg_fmap_price_index, ("raw_prices_fmap",)),
)
BASE_TABLES = (
    Model(marts.fct_bls_prices, ("stg_prices_bls",), tables.FCT_BLS_PRICES),
    Model(
        marts.fct_fmap_prices,
        ("stg_prices_fmap", "stg_fmap_price_index"),
        tables.FCT_FMAP_PRICES,
    ),
    Model(marts.dim_nutrition, ("stg_nutrition",), tables.DIM_NUTRITION),
)
DERIVED_TABLES = (
    Model(
        marts.fct_nutrition_per_dollar,
        ("fct_fmap_prices", "category_crosswalk", "dim_nutrition"),
        tables.FCT_NUTRITION_PER_DOLLAR,
    ),
)

# In dependency order. Models within a tier are independent of each other.
TIERS = (STAGING_VIEWS, BASE_TABLES, DERIVED_TABLES)
MODELS = tuple(model for tier in TIERS for model in tier)

_ANALYTICS_TABLES = (*tables.LOOKUPS, *(model.table for model in MODELS if model.table))
_STORED_TABLES = {
    table.name: table for table in (*tables.RAW_TABLES, *_ANALYTICS_TABLES)
}


def build_analytics(warehouse: Warehouse, only: str | None = None) -> None:
    """Build all models, or ``only`` the named model or input and its downstream models."""
    selected_models = MODELS if only is None else get_affected_models(only)
    # Views are session-scoped, so republish any that the selected models read.
    required_inputs = {name for model in selected_models for name in model.inputs}
    for tier in TIERS:
        publish_models(
            warehouse,
            [
                m
                for m in tier
                if m in selected_models or (not m.table and m.name in required_inputs)
            ],
        )


def get_affected_models(name: str) -> list[Model]:
    """Return the models that must be rebuilt when the named model or input changes."""
    if name not in _STORED_TABLES and all(model.name != name for model in MODELS):
        raise ValueError(f"unknown model or input: {name}")
    stale_names = {name}
    for model in MODELS:
        if stale_names.intersection(model.inputs):
            stale_names.add(model.name)
    return [model for model in MODELS if model.name in stale_names]


def publish_models(warehouse: Warehouse, models: Sequence[Model]) -> None:
    """Publish independent models concurrently.

    Views are materialized once here, so downstream tables and checks do not each reparse the
    raw payloads.
    """

    def publish_model(model: Model) -> None:
        df = model.plan(*(read_published(warehouse, name) for name in model.inputs))
        if model.table:
            warehouse.replace(model.table, df)
        else:
            warehouse.publish_view(model.name, materialize(df))

    run_concurrently(
        warehouse.spark, [partial(publish_model, model) for model in models]
    )


def publish_lookups(
    warehouse: Warehouse, crosswalk_df: DataFrame, items_df: DataFrame
) -> None:
    """Overwrite the category crosswalk and BLS series lookup tables."""
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace, tables.CATEGORY_CROSSWALK, crosswalk_df),
            partial(warehouse.replace, tables.BLS_SERIES_ITEMS, items_df),
        ],
    )


def register_published_tables(warehouse: Warehouse) -> None:
    """Register tables published by earlier sessions in the current session's catalog."""
    for table in _STORED_TABLES.values():
        if version := warehouse.current(table):
            warehouse.register(table, version)


def read_published(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a raw table, lookup, staging view or analytics table by name."""
    return (
        warehouse.read(_STORED_TABLES[name])
        if name in _STORED_TABLES
        else warehouse.read_view(name)
    )


def published_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every published staging view, lookup and analytics table."""

    def get_row_counts(names: Iterable[str], layer: str, kind: str) -> list[DataFrame]:
        count_dfs = {
            name: count_rows_by_frame(row_count=read_published(warehouse, name))
            for name in names
        }
        return [
            with_constants(count_df, table_name=name, layer=layer, kind=kind)
            for name, count_df in count_dfs.items()
        ]

    view_counts = get_row_counts(
        (model.name for model in STAGING_VIEWS), "staging", "view"
    )
    table_counts = get_row_counts(
        (table.name for table in _ANALYTICS_TABLES), "analytics", "table"
    )
    return union_all(view_counts + table_counts)
