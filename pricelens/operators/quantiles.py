"""Per-group quantiles for groups too large to fit in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.joins import as_lookup, null_safe_join
from pricelens.runtime import materialize

MEDIAN = Fraction(1, 2)

# Relative bin width is about 0.1%, so the full decimal(38,9) range needs fewer than 140,000 bins.
_BINS_PER_LOG_UNIT = 1000


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, Fraction],
    labels: Sequence[str] = (),
) -> DataFrame:
    """Compute exact discrete quantiles from rows of ``keys``, non-null ``value`` and ``count``.

    Quantile q of n values is the value at position ceil(q * n) in ascending order. Returns one
    row per group with its ``count``, one column per entry in ``quantiles``, and the minimum of
    each ``labels`` column.

    Values are binned on a log scale, and cumulative bin counts locate the bin containing each
    quantile. Only the distinct values in that narrow bin are sorted in a single task.
    """
    binned = histogram.withColumn("bin", _bin_index(F.col(value)))
    bins = binned.groupBy(*keys, "bin").agg(
        F.sum("count").alias("in_bin"), *(F.min(label).alias(label) for label in labels)
    )
    candidates = null_safe_join(
        binned.drop(*labels),
        _locate_quantile_bins(bins, keys, quantiles, labels),
        [*keys, "bin"],
    ).repartition(*keys)
    value_window = Window.partitionBy(*keys, "quantile").orderBy(value)
    at_or_above_quantile = candidates.withColumn(
        "seen", F.sum("count").over(value_window)
    ).filter(F.col("seen") >= F.col("position_in_bin"))
    return at_or_above_quantile.groupBy(
        *keys, *labels, F.col("total").alias("count")
    ).agg(
        *(
            F.min(F.when(F.col("quantile") == name, F.col(value))).alias(name)
            for name in quantiles
        )
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    accuracy: int,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Approximate ``exact_quantiles`` on unaggregated rows, with rank error up to n / accuracy.

    The sketch stores doubles, so a second pass maps each result back to the original value.
    """
    df = materialize(df.select(*keys, *labels, value))
    as_double = F.col(value).cast("double")
    sketches = df.groupBy(*keys).agg(
        F.percentile_approx(as_double, list(quantiles.values()), accuracy).alias(
            "sketched"
        )
    )
    agg_exprs = (
        F.min(F.when(as_double == F.col("sketched")[i], F.col(value))).alias(name)
        for i, name in enumerate(quantiles)
    )
    return (
        null_safe_join(df, as_lookup(sketches), keys)
        .groupBy(*keys)
        .agg(
            *(F.min(name).alias(name) for name in labels),
            F.count("*").alias("count"),
            *agg_exprs,
        )
    )


def _bin_index(value: Column) -> Column:
    as_double = value.cast("double")
    return F.floor(F.signum(as_double) * F.log1p(F.abs(as_double)) * _BINS_PER_LOG_UNIT)


def _locate_quantile_bins(
    bins: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Fraction],
    labels: Sequence[str],
) -> DataFrame:
    """Find the bin containing each quantile of each group, and its position within that bin."""
    bin_window = Window.partitionBy(*keys).orderBy("bin")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = bins.select(
        *keys,
        "bin",
        "in_bin",
        (F.sum("in_bin").over(bin_window) - F.col("in_bin")).alias("before_bin"),
        F.sum("in_bin").over(group_window).alias("total"),
        *(F.min(label).over(group_window).alias(label) for label in labels),
    )
    positions = ", ".join(
        f"'{name}', ceil(total * {q.numerator} / {q.denominator}) - before_bin"
        for name, q in quantiles.items()
    )
    return (
        cumulative.selectExpr(
            "*", f"explode(map({positions})) AS (quantile, position_in_bin)"
        )
        .filter("position_in_bin BETWEEN 1 AND in_bin")
        .drop("in_bin", "before_bin")
    )
