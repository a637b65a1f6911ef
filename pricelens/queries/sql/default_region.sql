-- The first national region name, or else the first of all.
SELECT coalesce(
    min(region_name) FILTER (
        contains(region_name, 'nation') OR region_name IN ('us', 'u.s.', 'united states')),
    min(region_name)) AS region_name
FROM serving_price_extract
WHERE region_name <> ''
