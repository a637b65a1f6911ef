-- The forecasts from the newest landed responses alone.
-- with raw_prices_bls from newest_series_responses
SELECT * FROM fct_bls_forecast
