-- A regional price for each required value that it lacks.
SELECT efpg_code, region_code, month_date, missing_column, efpg_name, region_name, mean_unit_value
FROM (
    SELECT *, unnest([
        CASE WHEN efpg_code IS NULL THEN 'efpg_code' END,
        CASE WHEN region_code IS NULL THEN 'region_code' END,
        CASE WHEN month_date IS NULL THEN 'month_date' END,
        CASE WHEN mean_unit_value IS NULL THEN 'mean_unit_value' END
    ]) AS missing_column
    FROM fct_fmap_prices
)
WHERE missing_column IS NOT NULL
