"""Queries that fit, backtest, publish and score price forecasts."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.jobs.forecast import forecast_from_landing, run_forecast
from pricelens.operators.frames import with_constants
from pricelens.operators.sizing import repartition_by_row_count
from pricelens.plans import forecast, staging
from pricelens.plans.serving import PROTEIN
from pricelens.queries.dataset import RUN_TIME, Dataset
from pricelens.runtime import materialize
from pricelens.sources.feeds import SERIES_RESPONSES
from pricelens.tables import FCT_BLS_FORECAST, FCT_BLS_PRICES


def fct_bls_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and return each series' next-month price and backtest accuracy."""
    data = Dataset(spark, data_dir)
    return run_forecast(
        data.warehouse(), RUN_TIME, source=data.labelled_series
    ).forecasts


def landing_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price pipeline end to end, from landed responses to published forecasts."""
    data = Dataset(spark, data_dir)
    landing_dir = data.restore_landing(SERIES_RESPONSES)
    _, forecast_run = forecast_from_landing(
        data.warehouse(), landing_dir, data.bls_series_items, RUN_TIME
    )
    return forecast_run.forecasts


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' history and whether it is long enough to forecast."""
    return forecast.check_series_eligibility(Dataset(spark, data_dir).fct_bls_prices)


def seasonal_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast training rows with lagged price and seasonal features."""
    return forecast.seasonal_lag_features(Dataset(spark, data_dir).unlabelled_series)


def fit_series_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one seasonal ridge model per series and return its coefficients."""
    return forecast.fit_series_ridge(Dataset(spark, data_dir).unlabelled_series)


def backtest_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each series' last six months out of sample, alongside the last-value baseline."""
    return forecast.backtest_one_step(Dataset(spark, data_dir).unlabelled_series)


def forecast_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search five ridge penalties per series and flag the best by backtest error."""
    return forecast.forecast_penalty_search(Dataset(spark, data_dir).unlabelled_series)


def forecast_year_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every series over a twelve-month horizon."""
    return forecast.forecast_year_ahead(Dataset(spark, data_dir).unlabelled_series)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the forecast table before and after its first write."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse()

    def summarize_stage(stage: str) -> DataFrame:
        forecasts = warehouse.read_or_empty(FCT_BLS_FORECAST)
        return with_constants(forecast.forecast_summary(forecasts), stage=stage)

    summary_before = summarize_stage("before")
    warehouse.replace(
        FCT_BLS_FORECAST, forecast.fct_bls_forecast(data.labelled_series, RUN_TIME)
    )
    return summary_before.union(summarize_stage("after"))


def accuracy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all forecasts by backtest accuracy, most accurate first."""
    forecasts = forecast.fct_bls_forecast(
        Dataset(spark, data_dir).labelled_series, RUN_TIME
    )
    return forecast.accuracy_leaderboard(materialize(forecasts))


def actuals_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast series' price history followed by its forecast point."""
    prices = materialize(Dataset(spark, data_dir).fct_bls_prices, dense=True)
    row_count = prices.count()
    partitioned_prices = repartition_by_row_count(prices, row_count, "series_id")
    forecasts = materialize(forecast.fct_bls_forecast(partitioned_prices, RUN_TIME))
    # A shuffle join partitions the prices to match the forecasts, so size the forecast
    # partitions by the price row count.
    return forecast.actuals_with_forecast(
        prices, repartition_by_row_count(forecasts, row_count, "series_id")
    )


def history_for_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first item's forecast panel with its history, forecast and connecting line."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse()
    warehouse.replace(FCT_BLS_PRICES, data.fct_bls_prices)
    run_forecast(warehouse, RUN_TIME)
    published_tables = warehouse.read(FCT_BLS_PRICES), warehouse.read_or_empty(
        FCT_BLS_FORECAST
    )
    return forecast.history_for_forecast(*published_tables)


def forecast_vs_new_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecasts against newly landed actual prices.

    Each forecast is for a month after its series' last stored month, so the actuals are only
    available in the landed files.
    """
    data = Dataset(spark, data_dir)
    responses = SERIES_RESPONSES.files(spark, data.restore_landing(SERIES_RESPONSES))
    raw_observations = materialize(SERIES_RESPONSES.raw_rows(responses, RUN_TIME))
    actuals = staging.deduplicate_series_prices(raw_observations)
    forecasts = forecast.fct_bls_forecast(data.labelled_series, RUN_TIME)
    return forecast.score_forecasts(forecasts, actuals)


def forecast_area_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and backtest regional prices for every category and region."""
    return forecast.forecast_area_prices(Dataset(spark, data_dir).stg_prices_fmap)


def forecast_protein_per_dollar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's categories by forecast protein per dollar."""
    data = Dataset(spark, data_dir)
    return forecast.forecast_per_dollar(
        forecast.forecast_area_prices(data.stg_prices_fmap),
        data.category_crosswalk,
        data.mapped_profile(PROTEIN),
    )
