-- The prices that are over 1 % away from their check value.
SELECT efpg_code, region_code, month_date, mean_unit_value, unit_value_check,
    mean_unit_value - unit_value_check AS difference
FROM fct_fmap_prices
WHERE abs(difference) * 100 > abs(unit_value_check)
