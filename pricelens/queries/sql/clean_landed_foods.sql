-- The landed foods, cleaned.
-- with raw_nutrition from last_listed_foods
SELECT * FROM stg_nutrition
