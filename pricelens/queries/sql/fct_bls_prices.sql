-- The retail price table has the rows of its staging view.
SELECT * FROM stg_prices_bls
