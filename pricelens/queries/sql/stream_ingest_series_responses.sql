-- The retail prices from all landed responses alone.
-- with raw_prices_bls from load_series_responses
SELECT * FROM fct_bls_prices
