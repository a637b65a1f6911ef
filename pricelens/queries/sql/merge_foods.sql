-- The stored foods with the landed ones laid over them.
SELECT landed.*, earlier.food_category AS previous_category,
    CASE WHEN earlier.is_stored THEN 'replaced' ELSE 'inserted' END AS change
FROM clean_landed_foods AS landed
LEFT JOIN (SELECT *, true AS is_stored FROM stg_nutrition) AS earlier
    ON earlier.fdc_id IS NOT DISTINCT FROM landed.fdc_id
UNION ALL
SELECT earlier.*, earlier.food_category, 'kept'
FROM stg_nutrition AS earlier
ANTI JOIN clean_landed_foods AS landed ON earlier.fdc_id IS NOT DISTINCT FROM landed.fdc_id
