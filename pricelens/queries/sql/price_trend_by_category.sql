-- The first five categories in the default region.
SELECT * EXCLUDE (price_index_geks)
FROM serving_price_extract
WHERE region_name = (SELECT region_name FROM default_region)
    AND efpg_name IN (
        SELECT DISTINCT efpg_name FROM serving_price_extract
        WHERE efpg_name <> '' ORDER BY efpg_name LIMIT 5)
