"""Seasonal ridge regression per monthly series, fitted with window aggregates.

Each price is regressed on the previous row's price and on the sine and cosine of its calendar
month, with standardised features and an unpenalised intercept (Hoerl and Kennard, 1970). With m
training pairs, feature covariances C and target covariances c, the coefficients in the original
units solve ``(C + penalty / m * diag(C)) b = c``. A fit therefore needs only running moments,
and a single pass over a series yields the expanding-window fit at every row.

Inputs have the ``keys`` columns, ``month_date`` and a double ``price``, with one row per series
and month. Window size is thus bounded by the number of months, regardless of skew in the raw
data. Any other column must be constant within a series and is passed through.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.arithmetic import percent_error

# sin(2 * pi * k / 12), built by symmetry so that months with equal sines get identical doubles.
_QUARTER_WAVE = (0.0, 0.5, math.sqrt(3) / 2)
_HALF_WAVE = (*_QUARTER_WAVE, 1.0, *_QUARTER_WAVE[:0:-1])
_SINES = (*_HALF_WAVE, *(0.0 - value for value in _HALF_WAVE))
_COSINES = (*_SINES[3:], *_SINES[:3])

# Suffixes for moment columns, e.g. cov_ps is the covariance of prev_price and month_sin.
_VARIABLES = {"p": "prev_price", "s": "month_sin", "c": "month_cos", "y": "target"}
_COVARIANCES = ("pp", "ps", "pc", "ss", "sc", "cc", "py", "sy", "cy")


@dataclass(frozen=True)
class ForecastSettings:
    """Backtest holdout and minimum training history, both in months, and the ridge penalty."""

    holdout: int = 6
    min_train: int = 12
    penalty: float = 1.0

    def __post_init__(self):
        if self.holdout < 0 or self.min_train < 2 or not self.penalty > 0:
            raise ValueError("need holdout >= 0, min_train >= 2 and penalty > 0")


DEFAULT_SETTINGS = ForecastSettings()


def month_sine(month: Column) -> Column:
    return _lookup_by_calendar_month(_SINES, month)


def month_cosine(month: Column) -> Column:
    return _lookup_by_calendar_month(_COSINES, month)


def with_features(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``prev_price``, ``month_sin``, ``month_cos`` and ``target``.

    All four are null on the first row of each series.
    """
    previous_price = F.lag("price").over(
        Window.partitionBy(*keys).orderBy("month_date")
    )
    has_previous = F.col("prev_price").isNotNull()
    return series.withColumn("prev_price", previous_price).withColumns(
        {
            "month_sin": F.when(has_previous, month_sine(F.col("month_date"))),
            "month_cos": F.when(has_previous, month_cosine(F.col("month_date"))),
            "target": F.when(has_previous, F.col("price")),
        }
    )


def expanding_moments(
    series: DataFrame, keys: Sequence[str], holdout: int
) -> DataFrame:
    """Compute expanding-window moments for the last ``holdout + 1`` rows of each series.

    ``n_months`` is the running count of prices. ``target_month`` is the next month to predict,
    and ``actual`` is its price, which is null on the last row.
    """
    time_window = f"PARTITION BY {', '.join(keys)} ORDER BY month_date"
    expanding_window = f"{time_window} ROWS UNBOUNDED PRECEDING"
    moments = with_features(series, keys).selectExpr(
        *series.columns,
        f"count(*) OVER ({expanding_window}) AS n_months",
        f"coalesce(lead(month_date) OVER ({time_window}), add_months(month_date, 1)) AS target_month",
        f"lead(price) OVER ({time_window}) AS actual",
        f"lead(month_date, {holdout + 1}) OVER ({time_window}) IS NULL AS near_end",
        *(
            f"avg({name}) OVER ({expanding_window}) AS mean_{x}"
            for x, name in _VARIABLES.items()
        ),
        *(
            f"covar_pop({_VARIABLES[x]}, {_VARIABLES[y]}) OVER ({expanding_window}) AS cov_{x}{y}"
            for x, y in _COVARIANCES
        ),
    )
    return moments.filter("near_end").drop("near_end")


def solve_ridge(
    moments: DataFrame, penalty: float | Column, min_train: int
) -> DataFrame:
    """Add ``intercept``, ``coef_prev``, ``coef_sin``, ``coef_cos`` and the ``predicted`` price.

    The symmetric 3x3 system is solved using cofactors. A constant feature has zero covariance
    with every variable, so setting its diagonal entry to 1 gives it a zero coefficient. The
    prediction is null for fits on fewer than ``min_train`` prices.
    """
    shrinkage = 1 + F.try_divide(F.lit(penalty), F.col("n_months") - 1)
    fits = (
        moments.withColumn("shrinkage", shrinkage)
        .selectExpr(
            "*",
            *(f"if(cov_{x}{x} > 0, cov_{x}{x} * shrinkage, 1) d_{x}" for x in "psc"),
        )
        .selectExpr(
            "*",
            "d_s * d_c - cov_sc * cov_sc AS k_pp",
            "d_p * d_c - cov_pc * cov_pc AS k_ss",
            "d_p * d_s - cov_ps * cov_ps AS k_cc",
            "cov_pc * cov_sc - cov_ps * d_c AS k_ps",
            "cov_ps * cov_sc - cov_pc * d_s AS k_pc",
            "cov_ps * cov_pc - cov_sc * d_p AS k_sc",
        )
        .selectExpr("*", "d_p * k_pp + cov_ps * k_ps + cov_pc * k_pc AS determinant")
        .selectExpr(
            *moments.columns,
            "(k_pp * cov_py + k_ps * cov_sy + k_pc * cov_cy) / determinant AS coef_prev",
            "(k_ps * cov_py + k_ss * cov_sy + k_sc * cov_cy) / determinant AS coef_sin",
            "(k_pc * cov_py + k_sc * cov_sy + k_cc * cov_cy) / determinant AS coef_cos",
        )
        .selectExpr(
            "*",
            "mean_y - coef_prev * mean_p - coef_sin * mean_s - coef_cos * mean_c AS intercept",
        )
    )
    prediction = predict(F.col("price"), F.col("target_month"))
    return fits.withColumn(
        "predicted", F.when(F.col("n_months") >= min_train, prediction)
    )


def predict(previous_price: Column, month: Column) -> Column:
    """Predict the price for ``month`` from the row's fitted coefficients, floored at 0."""
    price = (
        F.col("intercept")
        + F.col("coef_prev") * previous_price
        + F.col("coef_sin") * month_sine(month)
        + F.col("coef_cos") * month_cosine(month)
    )
    return F.greatest(price, F.lit(0.0))


def expanding_window_forecast(
    series: DataFrame,
    keys: Sequence[str],
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each series' backtest predictions, plus a forecast row where ``actual`` is null."""
    moments = expanding_moments(series, keys, settings.holdout)
    return solve_ridge(moments, settings.penalty, settings.min_train)


def final_fits(
    series: DataFrame,
    keys: Sequence[str],
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit one model per series on its full history, dropping series shorter than ``min_train``."""
    fits = expanding_window_forecast(series, keys, replace(settings, holdout=0))
    return fits.filter(F.col("n_months") >= settings.min_train)


def model_error() -> Column:
    """Return a backtest row's absolute percentage error, or null if the actual price is zero."""
    return percent_error(F.col("actual"), F.col("predicted"))


def naive_error() -> Column:
    """Return the absolute percentage error of the naive baseline, which repeats the last price."""
    return F.when(
        F.col("predicted").isNotNull(), percent_error(F.col("actual"), F.col("price"))
    )


def forecast_next_month(
    series: DataFrame,
    keys: Sequence[str],
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per series with its forecast, last price, and model and naive backtest MAPE.

    Values are not rounded. ``forecast_price`` is null for series with insufficient history.
    """
    return (
        expanding_window_forecast(series, keys, settings)
        .groupBy(*series.drop("month_date", "price").columns)
        .agg(
            F.max("target_month").alias("forecast_month"),
            F.max_by("predicted", "month_date").alias("forecast_price"),
            F.max("month_date").alias("last_month"),
            F.max_by("price", "month_date").alias("last_price"),
            F.avg(model_error()).alias("mape_backtest"),
            F.avg(naive_error()).alias("naive_mape_backtest"),
            F.count(model_error()).alias("n_backtest_points"),
            F.max("n_months").alias("n_train_months"),
        )
    )


def forecast_path(horizon: int) -> Column:
    """Return a fitted row's recursive forecast for the next ``horizon`` months as an array.

    Each prediction is used as the previous price for the next step.
    """

    def append_step(acc: Column, step: Column) -> Column:
        month = F.add_months("month_date", step)
        return F.array_append(acc, predict(F.element_at(acc, -1), month))

    init = F.array("price").cast("array<double>")
    return F.slice(
        F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, append_step), 2, horizon
    )


def _lookup_by_calendar_month(values: Sequence[float], month: Column) -> Column:
    literals = ", ".join(f"{value!r}D" for value in values)
    return F.element_at(F.expr(f"array({literals})"), F.month(month))
