-- The retail prices that have a series and a month.
SELECT * FROM fct_bls_prices WHERE series_id IS NOT NULL AND month_date IS NOT NULL
