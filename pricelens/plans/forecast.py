"""Price forecasts, backtests, and forecast accuracy reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.arithmetic import snap_to_zero, percent_change, percent_error
from pricelens.operators import ridge
from pricelens.operators.frames import drop_null_rows, union_all
from pricelens.operators.joins import as_lookup, null_safe_join
from pricelens.operators.ranking import rank_values
from pricelens.operators.ridge import DEFAULT_SETTINGS, ForecastSettings
from pricelens.plans.marts import select_crosswalk_pairs
from pricelens.plans.serving import select_series
from pricelens.tables import AREA_MONTH_KEY, AREA_SERIES_KEY, FCT_BLS_FORECAST

MODEL_NAME = "ridge_ar1_seasonal"
CANDIDATE_PENALTIES = (0.01, 0.1, 1, 10, 100)

_SERIES_KEY = ("series_id",)


def prepare_retail_series(prices: DataFrame, *label_cols: str) -> DataFrame:
    """Convert retail prices to the model's input schema, dropping null keys and prices."""
    valid_prices = drop_null_rows(prices, "series_id", "month_date", "price_usd")
    price = F.col("price_usd").cast("double").alias("price")
    return valid_prices.select("series_id", *label_cols, "month_date", price)


def check_series_eligibility(
    prices: DataFrame, min_train: int = DEFAULT_SETTINGS.min_train
) -> DataFrame:
    """Summarize each series' history and flag whether it is long enough to forecast."""
    return (
        drop_null_rows(prices, "series_id", "month_date", "price_usd")
        .groupBy("series_id", "item_label", "unit")
        .agg(
            F.count("*").alias("n_months"),
            F.min("month_date").alias("first_month"),
            F.max("month_date").alias("last_month"),
            F.max_by("price_usd", "month_date").alias("last_price_usd"),
        )
        .withColumn("eligible", F.col("n_months") >= min_train)
    )


def seasonal_lag_features(prices: DataFrame) -> DataFrame:
    """Build the model's training rows: each price with its lagged price and seasonal features."""
    features = drop_null_rows(
        ridge.with_features(prepare_retail_series(prices), _SERIES_KEY), "prev_price"
    )
    return features.withColumnRenamed("price", "price_usd").drop("target")


def fit_series_ridge(
    prices: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a ridge model per series and return its coefficients in the original units."""
    return ridge.final_fits(
        prepare_retail_series(prices), _SERIES_KEY, settings
    ).select(
        "series_id",
        (F.col("n_months") - 1).alias("n_pairs"),
        *_denoise_columns("intercept", "coef_prev", "coef_sin", "coef_cos"),
    )


def backtest_one_step(
    prices: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each series' holdout months one step ahead, training only on earlier months."""
    predictions = ridge.expanding_window_forecast(
        prepare_retail_series(prices), _SERIES_KEY, settings
    )
    is_backtest_point = F.col("actual").isNotNull() & (
        F.col("n_months") >= settings.min_train
    )
    return predictions.filter(is_backtest_point).select(
        "series_id",
        F.col("target_month").alias("month_date"),
        F.col("n_months").alias("n_train_months"),
        F.col("actual").alias("actual_usd"),
        snap_to_zero(F.col("predicted")).alias("predicted_usd"),
        F.col("price").alias("naive_usd"),
        snap_to_zero(ridge.model_error()).alias("ape_pct"),
        snap_to_zero(ridge.naive_error()).alias("naive_ape_pct"),
    )


def fct_bls_forecast(
    prices: DataFrame,
    generated_at: datetime,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return next month's forecast and backtest accuracy for each series with enough history."""
    forecasts = forecast_all_series(prices, generated_at, settings)
    return forecasts.filter(F.col("n_train_months") >= settings.min_train)


def forecast_all_series(
    prices: DataFrame,
    generated_at: datetime,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one forecast row per series, with a null forecast price if history is too short."""
    series = prepare_retail_series(prices, "item_label", "unit")
    pct_change = percent_change(F.col("forecast_price"), F.col("last_price"))
    forecasts = ridge.forecast_next_month(series, _SERIES_KEY, settings).withColumns(
        {
            "forecast_price_usd": F.bround("forecast_price", 4),
            "last_actual_month": F.col("last_month"),
            "last_actual_price_usd": F.bround("last_price", 4),
            "pct_change_vs_last": F.bround(pct_change, 2),
            "model": F.lit(MODEL_NAME),
            "mape_backtest": F.bround("mape_backtest", 2),
            "naive_mape_backtest": F.bround("naive_mape_backtest", 2),
            "generated_at": F.lit(generated_at),
        }
    )
    return forecasts.select(*FCT_BLS_FORECAST.columns)


def forecast_year_ahead(
    prices: DataFrame, months: int = 12, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recursively forecast the next ``months`` months of each series from a single fit."""
    if months < 1:
        raise ValueError("months must be at least 1")
    horizon = F.col("step") + 1
    return (
        ridge.final_fits(prepare_retail_series(prices), _SERIES_KEY, settings)
        .select(
            "*", F.posexplode(ridge.forecast_path(months)).alias("step", "forecast")
        )
        .select(
            "series_id",
            horizon.cast("long").alias("horizon"),
            F.add_months("month_date", horizon).alias("forecast_month"),
            snap_to_zero(F.col("forecast")).alias("forecast_price_usd"),
        )
    )


def forecast_penalty_search(
    prices: DataFrame,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute backtest MAPE per series and penalty, and flag each series' best penalty.

    Ties go to the larger penalty. The moments do not depend on the penalty, so all candidates
    share one pass over the prices.
    """
    if not penalties or min(penalties) <= 0:
        raise ValueError("need at least one penalty, and all of them positive")
    moments = ridge.expanding_moments(
        prepare_retail_series(prices), _SERIES_KEY, settings.holdout
    )
    scorable = moments.filter(
        (F.col("actual") != 0) & (F.col("n_months") >= settings.min_train)
    )
    candidates = scorable.withColumn(
        "penalty", F.explode(F.lit([str(p) for p in penalties]))
    )
    penalty = F.col("penalty").cast("double")
    rank_window = Window.partitionBy("series_id").orderBy(
        F.round("mape_backtest", 6), penalty.desc()
    )
    return (
        ridge.solve_ridge(candidates, penalty, settings.min_train)
        .groupBy("series_id", "penalty")
        .agg(
            F.count("*").alias("n_backtest_points"),
            snap_to_zero(F.avg(ridge.model_error())).alias("mape_backtest"),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def forecast_area_prices(
    area_prices: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the next-month forecast and backtest on regional prices, per category and region."""
    series = drop_null_rows(area_prices, *AREA_SERIES_KEY).select(
        *AREA_MONTH_KEY, F.col("mean_unit_value").cast("double").alias("price")
    )
    forecasts = ridge.forecast_next_month(series, AREA_SERIES_KEY, settings)
    return forecasts.filter(F.col("n_train_months") >= settings.min_train).select(
        *AREA_SERIES_KEY,
        "forecast_month",
        snap_to_zero(F.col("forecast_price")).alias("forecast_unit_value"),
        F.col("last_price").alias("last_unit_value"),
        *_denoise_columns("mape_backtest", "naive_mape_backtest"),
        "n_backtest_points",
        "n_train_months",
    )


def forecast_per_dollar(
    area_forecasts: DataFrame, crosswalk: DataFrame, nutrient_profile: DataFrame
) -> DataFrame:
    """Rank each region's categories by the forecast amount of one nutrient per dollar.

    Only forecasts for the region's latest forecast month are ranked. That month is computed over
    all categories, but only mapped ones are collected, so the crosswalk size bounds each region's
    array.
    """
    amounts = select_crosswalk_pairs(crosswalk).join(
        nutrient_profile, F.col("fdc_food_category") == F.col("food_category")
    )
    is_eligible = F.col("amount_per_100g").isNotNull() & (
        F.col("forecast_unit_value") > 0
    )
    entry = F.struct(
        "efpg_code", "forecast_month", "forecast_unit_value", "amount_per_100g"
    )
    per_dollar = F.col("amount_per_100g").cast("double") / F.col("forecast_unit_value")
    rank_window = Window.partitionBy("region_code").orderBy(
        F.round(per_dollar, 6).desc()
    )
    return (
        area_forecasts.join(as_lookup(amounts), "efpg_code", "left")
        .groupBy("region_code")
        .agg(
            F.max("forecast_month").alias("latest_month"),
            F.collect_list(F.when(is_eligible, entry)).alias("entries"),
        )
        .select("region_code", "latest_month", F.inline("entries"))
        .filter("forecast_month = latest_month")
        .drop("latest_month")
        .withColumn("forecast_per_dollar", per_dollar)
        .withColumn("forecast_rank", F.rank().over(rank_window).cast("long"))
    )


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    """Return one row with the series count, mean backtest errors, and latest generation time."""
    return forecasts.agg(
        F.count("*").alias("series_count"),
        F.avg("mape_backtest").alias("mean_mape"),
        F.avg("naive_mape_backtest").alias("mean_naive_mape"),
        F.max("generated_at").alias("generated_at"),
    )


def accuracy_leaderboard(forecasts: DataFrame) -> DataFrame:
    """Rank forecasts by ascending backtest MAPE; those without a backtest rank last."""
    ranks = as_lookup(rank_values(forecasts, "mape_backtest"))
    return (
        null_safe_join(forecasts, ranks, ["mape_backtest"])
        .select(
            "series_id",
            F.col("rank").alias("accuracy_rank"),
            "item_label",
            "unit",
            "forecast_month",
            "forecast_price_usd",
            "last_actual_price_usd",
            "pct_change_vs_last",
            "mape_backtest",
            "naive_mape_backtest",
        )
        .orderBy("accuracy_rank", "series_id")
    )


def history_for_forecast(
    prices: DataFrame, forecasts: DataFrame, item_label: str | None = None
) -> DataFrame:
    """Build the forecast chart data for one item, defaulting to the first label with a forecast.

    If several forecast series share the label, the lowest ``series_id`` is used. The output has
    three kinds of rows: each ``actual`` price, the ``forecast`` with its accuracy, and the two
    endpoints of the ``connector`` line from the last price to the forecast. An unknown label
    returns no rows.
    """
    item_forecasts = select_series(
        forecasts, None if item_label is None else [item_label]
    )
    first_series = (
        item_forecasts.orderBy("item_label", "series_id").select("series_id").take(1)
    )
    is_selected = F.col("series_id").isin([series_id for (series_id,) in first_series])
    history = drop_null_rows(prices, "month_date").filter(is_selected)
    forecast = forecasts.filter(is_selected)
    label_cols = ("item_label", "unit")
    point_cols = ("forecast_month", "forecast_price_usd")
    metric_cols = ("pct_change_vs_last", "mape_backtest", "naive_mape_backtest")
    panel = union_all(
        [
            _select_chart_points(
                history, "actual", "month_date", "price_usd", *label_cols
            ),
            _select_chart_points(
                forecast, "forecast", *point_cols, *label_cols, *metric_cols
            ),
            _select_chart_points(
                forecast,
                "connector",
                "last_actual_month",
                "last_actual_price_usd",
                *label_cols,
            ),
            _select_chart_points(forecast, "connector", *point_cols, *label_cols),
        ]
    )
    return panel.select(
        "series_id", "kind", "month_date", *label_cols, "price_usd", *metric_cols
    )


def actuals_with_forecast(
    prices: DataFrame, forecasts: DataFrame, item_label: str | None = None
) -> DataFrame:
    """Union each forecast series' actuals and forecast, optionally filtered by ``item_label``."""
    selected_forecasts = (
        forecasts if item_label is None else select_series(forecasts, [item_label])
    )
    history = drop_null_rows(prices, "month_date").join(
        selected_forecasts, "series_id", "left_semi"
    )
    return _select_chart_points(
        history, "actual", "month_date", "price_usd", "item_label"
    ).union(
        _select_chart_points(
            selected_forecasts,
            "forecast",
            "forecast_month",
            "forecast_price_usd",
            "item_label",
        )
    )


def score_forecasts(forecasts: DataFrame, observed_prices: DataFrame) -> DataFrame:
    """Compute each forecast's error against the observed price, or null if none was observed."""
    actuals = observed_prices.select(
        "series_id",
        F.col("month_date").alias("forecast_month"),
        F.col("price_usd").cast("double").alias("actual_price_usd"),
    )
    actual = F.col("actual_price_usd")
    return forecasts.join(actuals, ["series_id", "forecast_month"], "left").select(
        "series_id",
        "forecast_month",
        "forecast_price_usd",
        "last_actual_price_usd",
        "actual_price_usd",
        percent_error(actual, F.col("forecast_price_usd")).alias("ape_pct"),
        percent_error(actual, F.col("last_actual_price_usd")).alias("naive_ape_pct"),
    )


def _select_chart_points(
    df: DataFrame, kind: str, month_col: str, price_col: str, *extra_cols: str
) -> DataFrame:
    return df.select(
        "series_id",
        F.col(month_col).alias("month_date"),
        F.lit(kind).alias("kind"),
        *extra_cols,
        F.col(price_col).cast("double").alias("price_usd"),
    )


def _denoise_columns(*names: str) -> list[Column]:
    return [snap_to_zero(F.col(name)).alias(name) for name in names]
