-- The runs of consecutive months in which a category leads.
WITH leaders AS (
    SELECT region_code, nutrient_number, unit, efpg_code, month_date,
        lag(month_date) OVER (
            PARTITION BY region_code, nutrient_number, unit, efpg_code ORDER BY month_date
        ) IS DISTINCT FROM month_date - INTERVAL 1 MONTH AS starts_run
    FROM fct_nutrition_per_dollar
    WHERE nutrient_rank = 1 AND amount_per_dollar > 0
        AND region_code IS NOT NULL AND unit IS NOT NULL
), runs AS (
    SELECT *, max(month_date) FILTER (starts_run) OVER (
        PARTITION BY region_code, nutrient_number, unit, efpg_code ORDER BY month_date
    ) AS first_month
    FROM leaders
)
SELECT region_code, nutrient_number, unit, efpg_code, first_month,
    max(month_date) AS last_month, count(*) AS month_count
FROM runs
GROUP BY ALL
