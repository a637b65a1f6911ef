-- The protein that a dollar is forecast to buy, ranked per region.
WITH newest AS (
    SELECT * FROM forecast_area_prices
    QUALIFY forecast_month = max(forecast_month) OVER (PARTITION BY region_code)
)
SELECT region_code, efpg_code, forecast_month, forecast_unit_value, amount_per_100g,
    amount_per_100g / forecast_unit_value AS forecast_per_dollar,
    rank() OVER (PARTITION BY region_code ORDER BY round(forecast_per_dollar, 6) DESC)
        AS forecast_rank
FROM newest
JOIN category_crosswalk ON efpg_code = fmap_efpg_code
JOIN dim_nutrition ON food_category = fdc_food_category
WHERE forecast_unit_value > 0 AND nutrient_number = '203' AND unit = 'G'
