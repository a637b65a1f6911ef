"""Test the forecast job's behaviour and compare its predictions with a reference NumPy fit."""

import math
import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pricelens.operators.ridge import ForecastSettings
from pricelens.plans import forecast
from pricelens.runtime import materialize
from pricelens.tables import FCT_BLS_FORECAST, FCT_BLS_PRICES
from tests.brute_force import ridge_forecast
from tests.builders import SECOND_LOAD_TIME, make_df, month
from tests.compare import collect_sorted_rows


def make_seasonal_series(num_months: int) -> list[float]:
    return [
        round(2 + 0.01 * t + 0.2 * math.sin(2 * math.pi * t / 12), 9)
        for t in range(num_months)
    ]


def make_price_table(spark, **series: list[float]):
    rows = [
        {
            "series_id": name,
            "item_label": name,
            "month_date": month(i),
            "price_usd": Decimal(f"{price:.9f}"),
        }
        for name, prices in series.items()
        for i, price in enumerate(prices)
    ]
    return make_df(spark, FCT_BLS_PRICES, rows)


@pytest.fixture(scope="module")
def forecasts(spark):
    prices_df = make_price_table(
        spark,
        clean=make_seasonal_series(48),
        short=make_seasonal_series(11),
        minimal=make_seasonal_series(12),
        flat=[3.1] * 24,
        with_zero=[*make_seasonal_series(23), 0],
        falling=[23.1 - t for t in range(24)],
    )
    return {
        row.series_id: row
        for row in forecast.fct_bls_forecast(prices_df, SECOND_LOAD_TIME).collect()
    }


def test_forecast_beats_naive_baseline_on_clean_seasonal_series(forecasts):
    row = forecasts["clean"]
    assert (row.forecast_month, row.n_backtest_points) == (month(48), 6)
    assert (row.forecast_price_usd, row.pct_change_vs_last) == (2.4684, 4.15)
    assert (row.mape_backtest, row.naive_mape_backtest) == (0.44, 2.71)


def test_minimum_history_produces_forecast_without_backtest(forecasts):
    assert "short" not in forecasts
    row = forecasts["minimal"]
    assert row.forecast_price_usd == 2.0827
    assert (row.mape_backtest, row.naive_mape_backtest, row.n_backtest_points) == (
        None,
        None,
        0,
    )


def test_handles_flat_zero_and_falling_prices(forecasts):
    assert (forecasts["flat"].forecast_price_usd, forecasts["flat"].mape_backtest) == (
        3.1,
        0,
    )
    assert forecasts["with_zero"].n_backtest_points == 5
    assert forecasts["with_zero"].pct_change_vs_last is None
    assert forecasts["falling"].forecast_price_usd == 0


@pytest.mark.parametrize(
    "settings", [ForecastSettings(), ForecastSettings(30, 2, 0.01)]
)
def test_backtest_matches_reference_fit_without_lookahead(spark, settings):
    rng = random.Random(4)
    series = {
        f"s{i}": [
            round(level + rng.gauss(0, 0.5), 4) for _ in range(rng.randint(13, 30))
        ]
        for i, level in enumerate([0, 1, 5, 1e6] * 2)
    }
    predictions = forecast.backtest_one_step(
        make_price_table(spark, **series), settings
    ).collect()
    expected = {
        (name, month(n)): max(0, ridge_forecast(prices[:n], settings.penalty))
        for name, prices in series.items()
        for n in range(
            max(settings.min_train, len(prices) - settings.holdout), len(prices)
        )
    }
    actual = {(row.series_id, row.month_date): row.predicted_usd for row in predictions}
    assert actual == pytest.approx(expected, rel=1e-12, abs=1e-9)


@pytest.mark.parametrize(
    "settings", [{"holdout": -1}, {"min_train": 1}, {"penalty": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        ForecastSettings(**settings)


def test_price_history_is_limited_to_matching_items_with_forecasts(spark):
    prices_df = make_price_table(
        spark,
        eggs=make_seasonal_series(13),
        milk=[2] * 12,
        beer=make_seasonal_series(3),
    )
    forecast_df = materialize(forecast.fct_bls_forecast(prices_df, SECOND_LOAD_TIME))
    chart_dfs = (
        forecast.actuals_with_forecast(prices_df, forecast_df, item)
        for item in ("eggs", "beer", None)
    )
    assert [df.count() for df in chart_dfs] == [14, 0, 27]
    panel_dfs = (
        forecast.history_for_forecast(prices_df, forecast_df, item)
        for item in ("Eggs", "beer", None)
    )
    assert [df.count() for df in panel_dfs] == [0, 0, 16]

    milk_df = forecast.history_for_forecast(prices_df, forecast_df, "milk").filter(
        "kind != 'actual'"
    )
    assert collect_sorted_rows(
        milk_df, "kind", "month_date", "price_usd", "pct_change_vs_last"
    ) == [
        ("connector", month(11), 2, None),
        ("connector", month(12), 2, None),
        ("forecast", month(12), 2, 0),
    ]


def test_leaderboard_is_sorted_by_accuracy(spark):
    mape_by_series = {"a": None, "b": 2.5, "c": 0.1, "d": 9.0, "e": 2.5}
    rows = [
        {"series_id": name, "mape_backtest": mape}
        for name, mape in mape_by_series.items()
    ]
    leaderboard = forecast.accuracy_leaderboard(
        make_df(spark, FCT_BLS_FORECAST, rows)
    ).collect()
    assert [row[:2] for row in leaderboard] == [
        ("c", 1),
        ("b", 2),
        ("e", 2),
        ("d", 4),
        ("a", 5),
    ]
