-- The positive regional prices that have both codes.
SELECT * FROM stg_prices_fmap
WHERE efpg_code IS NOT NULL AND region_code IS NOT NULL AND mean_unit_value > 0
