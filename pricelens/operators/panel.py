"""Impute gaps in monthly panels with a two-way (member and month) fixed effects model.

A panel can have any number of members but relatively few months, so the member effects are
partialled out first (Frisch and Waugh, 1933), leaving one normal equation per month. Each task
computes partial sums for its members, Spark aggregates them, and only the small per-panel system
is solved in a single task. The least squares solution is exact rather than iterative.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import month_from_index, month_index
from pricelens.operators.joins import as_lookup
from pricelens.runtime import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EQUATIONS_SCHEMA = (
    "panel bigint, month bigint, other_month bigint, weight double, target double"
)
_MONTH_EFFECTS_SCHEMA = (
    "panel bigint, month bigint, month_effect double, component bigint"
)


def estimate_gaps(df: DataFrame, panel: str, member: str) -> DataFrame:
    """Return an ``estimate`` for each missing month between a member's first and last observation.

    ``df`` must have one double ``value`` per ``panel``, ``member`` and ``month_date``, with
    integer panel IDs. The estimate is null when no chain of observations connects the member to
    the month, because effects from different connected components are not comparable.
    """
    members = materialize(
        df.groupBy(F.col(panel).alias("panel"), member).agg(
            F.collect_list(
                F.struct(month_index(F.col("month_date")).alias("month"), "value")
            ).alias("cells")
        )
    )
    month_effects = as_lookup(_month_effects(members))

    months = F.col("cells.month")
    missing_months = F.array_except(
        F.sequence(F.array_min(months), F.array_max(months)), months
    )
    members_with_gaps = members.where(
        F.array_max(months) - F.array_min(months) >= F.size(months)
    )
    member_effects = (
        members_with_gaps.select("panel", member, F.inline("cells"))
        .join(month_effects, ["panel", "month"])
        .groupBy("panel", member)
        .agg(
            F.avg(F.col("value") - F.col("month_effect")).alias("member_effect"),
            F.min("component").alias("member_component"),
        )
    )
    is_connected = F.col("component") == F.col("member_component")
    return (
        members_with_gaps.select(
            "panel", member, F.explode(missing_months).alias("month")
        )
        .join(member_effects, ["panel", member])
        .join(month_effects, ["panel", "month"], "left")
        .select(
            F.col("panel").alias(panel),
            member,
            month_from_index(F.col("month")).alias("month_date"),
            F.when(is_connected, F.col("member_effect") + F.col("month_effect")).alias(
                "estimate"
            ),
        )
    )


def _month_effects(members: DataFrame) -> DataFrame:
    return (
        members.select("panel", "cells.month", "cells.value")
        .sortWithinPartitions("panel")
        .mapInPandas(_partial_normal_equations, _EQUATIONS_SCHEMA)
        .groupBy("panel", "month", "other_month")
        .agg(F.sum("weight").alias("weight"), F.sum("target").alias("target"))
        .groupBy("panel")
        .applyInPandas(_solve_panel, _MONTH_EFFECTS_SCHEMA)
    )


def _partial_normal_equations(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield per-batch partial sums for the upper triangle of each panel's normal equations."""
    for batch in batches:
        for panel, members in batch.groupby("panel"):
            counts = members["month"].map(len).to_numpy()
            member_idx = np.repeat(np.arange(len(members)), counts)
            months, month_idx = np.unique(
                np.concatenate(members["month"].values), return_inverse=True
            )
            values = np.concatenate(members["value"].values)

            observed = np.zeros((len(members), len(months)))
            observed[member_idx, month_idx] = 1
            overlap = observed.T @ (observed / counts[:, None])
            weights = np.diag(observed.sum(axis=0)) - overlap
            rhs = np.bincount(
                month_idx,
                values - (np.bincount(member_idx, values) / counts)[member_idx],
            )

            row, column = np.nonzero(np.triu(overlap))
            yield pd.DataFrame(
                {
                    "panel": panel,
                    "month": months[row],
                    "other_month": months[column],
                    "weight": weights[row, column],
                    "target": np.where(row == column, rhs[row], 0.0),
                }
            )


def _solve_panel(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve for a panel's month effects, relative to each connected component's first month."""
    months, row = np.unique(equations["month"], return_inverse=True)
    column = np.searchsorted(months, equations["other_month"])
    weights = np.zeros((len(months), len(months)))
    weights[row, column] = weights[column, row] = equations["weight"]
    rhs = np.bincount(row, equations["target"])

    component = _component_roots(weights != 0)
    is_free = component != np.arange(len(months))
    effects = np.zeros(len(months))
    effects[is_free] = np.linalg.solve(weights[np.ix_(is_free, is_free)], rhs[is_free])
    return pd.DataFrame(
        {
            "panel": equations["panel"].iloc[0],
            "month": months,
            "month_effect": effects,
            "component": component,
        }
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
