-- The first category in its first five regions, the default region replacing the fifth.
WITH category AS (
    SELECT * EXCLUDE (price_index_geks), dense_rank() OVER (ORDER BY region_name) AS place
    FROM serving_price_extract
    WHERE region_name <> ''
        AND efpg_name = (SELECT min(efpg_name) FROM serving_price_extract WHERE efpg_name <> '')
)
SELECT * EXCLUDE (place)
FROM category
WHERE place <= 4 OR place = (
    SELECT greatest(5, max(place)) FROM category JOIN default_region USING (region_name))
