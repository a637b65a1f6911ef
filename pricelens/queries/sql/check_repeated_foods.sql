-- The food ids that occur in several raw rows.
SELECT fdc_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM raw_nutrition
WHERE fdc_id IS NOT NULL
GROUP BY fdc_id
HAVING count(*) > 1
