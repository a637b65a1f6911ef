"""Weighted source mixing with curriculum scheduling, using only native Spark expressions.

A source's schedule lists its weight at evenly spaced points from the start to the end of training,
with linear interpolation between them. Its integral is the source's overall weight, which
determines how many words it contributes. The normalised cumulative integral (CDF) is the fraction
of those words consumed by a given point, so its inverse gives each document's training position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.columns import attach, temp_column_name, word_count
from pricelens.llm.salting import lookup_join
from pricelens.operators.joins import null_safe_join
from pricelens.operators.ranking import rank_values, running_totals
from pricelens.runtime import materialize

# Decaying, constant and late ramp-up schedules, with overall weights of 5, 2 and 1.
DEFAULT_CURRICULUM = ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.5, 0.5, 2.5))
DEFAULT_BUDGET = 1.5
MAX_EPOCHS = 2


def assign_schedules_round_robin(
    docs: DataFrame, curriculum: Sequence[Sequence[float]] = DEFAULT_CURRICULUM
) -> DataFrame:
    """Assign schedules round-robin to the sources, ordered by code point with nulls last."""
    schedules = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in curriculum)
    )
    schedule_idx = ((F.col("rank") - 1) % len(curriculum)).cast("int")
    ranked_df = rank_values(docs.select("source"), "source", dense=True)
    return ranked_df.select("source", schedules[schedule_idx].alias("weights"))


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = DEFAULT_BUDGET,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Annotate each row with its sampled size and training positions.

    ``schedules`` has one array of ``weights`` per ``source``. A total of ``budget`` times the
    corpus size is allocated to sources by overall weight. Each source is capped at ``max_epochs``
    times its own size, and the excess is redistributed by weight. Sources are read in a shuffled
    order that depends only on ``seed`` and the rows. A document is included in full if its midpoint
    is within the target, so a source misses its target by at most half a document.

    Adds ``size`` (word count, unless an expression such as a token count is given),
    ``source_size``, ``target``, ``taken`` (size times number of copies) and ``positions`` (the
    training position of each copy, from 0 to 1).

    A null source is treated as a regular source, and sources without a schedule are not sampled.
    Null or empty text has size 0 and is never sampled. Duplicate rows and rows with null ids count
    as separate documents. Empty input returns an empty DataFrame.
    """
    return attach(
        docs,
        *_plan_sampling(docs, schedules, budget, max_epochs, size, seed),
        _placement_columns
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = DEFAULT_BUDGET,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one unchanged row for each copy planned by ``plan_mix``, in training order.

    Rows are range-partitioned and sorted by position, with ties broken by source and id, so
    reading the output files in filename order preserves the training order.
    """
    position_col = temp_column_name()

    def select_positions(plan: Column, duplicate_idx: Column) -> dict[str, Column]:
        return {position_col: _placement_columns(plan, duplicate_idx)["positions"]}

    sort_cols = (position_col, "source", "doc_id")
    return (
        attach(
            docs,
            *_plan_sampling(docs, schedules, budget, max_epochs, size, seed),
            select_positions
        )
        .withColumn(position_col, F.explode(position_col))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(position_col)
    )


def source_targets(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float = DEFAULT_BUDGET,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Add the schedule, its integral and the ``target`` to each (``source``, ``source_size``) row.

    Uses water-filling: all uncapped sources get the same number of words per unit of weight. For
    each j, cap the first j sources to saturate and divide the remaining budget among the rest. No
    j overestimates the rate and the correct j gives it exactly, so the rate is the maximum over j.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError("the budget must not be negative, and max_epochs at least 1")
    sources_df = materialize(
        null_safe_join(sizes, _integrate_schedules(schedules), ["source"], "left")
    )
    total_size, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    cumulative_df = running_totals(
        sources_df.filter("weight > 0"),
        [F.col("source_size") / F.col("weight"), "source"],
        size_before="source_size",
        weight_before="weight",
    )
    remaining_words = budget * (total_size or 0) - max_epochs * F.col("size_before")
    remaining_weight = F.greatest(
        (total_weight or 0.0) - F.col("weight_before"), "weight"
    )
    rate = (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    allocation = rate * F.coalesce("weight", F.lit(0.0))
    return sources_df.withColumn(
        "target", F.least(allocation, max_epochs * F.col("source_size"))
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each schedule and add its cumulative integral (``areas``) and total (``weight``)."""
    raw_weights = F.max(F.col("weights").cast("array<double>"))
    in_range = F.forall(
        raw_weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    is_valid = (F.count("*") == 1) & in_range
    validated_weights = (
        F.when(is_valid & (F.size(raw_weights) > 1), raw_weights)
        .when(is_valid & (F.size(raw_weights) == 1), F.concat(raw_weights, raw_weights))
        .otherwise(
            F.raise_error("each source needs one schedule of non-negative weights")
        )
    )
    weights = F.col("weights")
    n_steps = F.size("weights") - 1

    def append_area(areas: Column, step: Column) -> Column:
        trapezoid = (weights[step] + weights[step + 1]) / (2 * n_steps)
        return F.array_append(areas, areas[step] + trapezoid)

    initial = F.lit([0.0]).cast("array<double>")
    return (
        schedules.groupBy("source")
        .agg(validated_weights.alias("weights"))
        .withColumn(
            "areas",
            F.aggregate(F.sequence(F.lit(0), n_steps - 1), initial, append_area),
        )
        .withColumn("weight", F.element_at("areas", -1))
    )


def _plan_sampling(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float,
    max_epochs: int,
    size: Column | None,
    seed: int,
) -> tuple[Column, DataFrame]:
    """Return the document join key and a DataFrame of each key's source plan and word offset."""
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    join_key = F.struct("source", "doc_id", size.alias("size"))
    keys_df = (
        docs.select(join_key.alias("key"))
        .groupBy("key")
        .count()
        .selectExpr("key", "key.source", "key.size", "key.size * count AS words")
    )
    random_order = [F.xxhash64(F.lit(seed), "key"), "key"]
    offsets = running_totals(keys_df, random_order, ["source"], offset="words")
    sizes = offsets.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, schedules, budget, max_epochs)
    # Wrap the source in a struct to make the join null-safe.
    offsets, targets = (
        df.withColumn("source", F.struct("source")) for df in (offsets, targets)
    )
    return join_key, lookup_join(offsets, targets, "source", spread_by="key").drop(
        "source", "words"
    )


def _placement_columns(plan: Column, duplicate_idx: Column) -> dict[str, Column]:
    size, source_size, target = (
        plan[name] for name in ("size", "source_size", "target")
    )
    midpoint = plan["offset"] + (duplicate_idx + 0.5) * size
    is_sampled = (size > 0) & (midpoint <= target)
    n_copies = F.when(
        is_sampled, F.floor((target - midpoint) / source_size) + 1
    ).otherwise(0)
    positions = F.transform(
        F.array_repeat(midpoint, n_copies.cast("int")),
        lambda offset, epoch: _inverse_cdf(
            plan, (offset + epoch * source_size) / target
        ),
    )
    return {
        "size": size,
        "source_size": source_size,
        "target": target,
        "taken": n_copies * size,
        "positions": positions,
    }


def _inverse_cdf(schedule: Column, quantile: Column) -> Column:
    """Return the training position where the schedule's CDF reaches a positive ``quantile``.

    The weight is linear within a step, so the area is quadratic. This form of the quadratic
    formula remains valid when the slope is zero.
    """
    weights = schedule["weights"]
    areas = schedule["areas"]
    n_steps = F.size(weights) - 1
    target_area = F.least(quantile, F.lit(1.0)) * schedule["weight"]
    step = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = (target_area - areas[step]) * n_steps
    start_weight = weights[step]
    slope = weights[step + 1] - weights[step]
    end_weight = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * residual, F.lit(0.0))
    )
    return (
        step + F.least(2 * residual / (start_weight + end_weight), F.lit(1.0))
    ) / n_steps
