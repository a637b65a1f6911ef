-- The greatest amount per generic food, nutrient and unit.
WITH elements AS (
    SELECT fdc_id, food_category, unnest(json_extract(food_nutrients, '$[*]')) AS element
    FROM stg_nutrition
    WHERE food_category IS NOT NULL
        AND (data_type IN ('Foundation', 'SR Legacy') OR data_type LIKE 'Survey%')
), entries AS (
    SELECT fdc_id, food_category,
        json_text(element, 'nutrientNumber') AS nutrient_number,
        json_text(element, 'nutrientName') AS name,
        json_text(element, 'unitName') AS unit,
        json_text(element, 'value') AS amount
    FROM elements
)
SELECT fdc_id, nutrient_number, unit, food_category, min(name) AS nutrient_name,
    max(as_decimal(amount)) AS amount_per_100g, count(*) AS entry_count
FROM entries
WHERE nutrient_number IS NOT NULL AND as_decimal(amount) IS NOT NULL
GROUP BY ALL
