-- The streamed ranking equals the one built in a batch.
SELECT efpg_code, region_code, month_date, nutrient_number, unit, mean_unit_value,
    amount_per_dollar, nutrient_rank
FROM fct_nutrition_per_dollar
