-- The first and last month of each price table.
SELECT *, strftime(first_month, '%b %Y') || ' – ' || strftime(last_month, '%b %Y') AS caption
FROM (
    SELECT 'fct_fmap_prices' AS table_name, min(month_date) AS first_month,
        max(month_date) AS last_month
    FROM fct_fmap_prices
    UNION ALL
    SELECT 'fct_bls_prices', min(month_date), max(month_date) FROM fct_bls_prices
    UNION ALL
    SELECT 'fct_nutrition_per_dollar', min(month_date), max(month_date)
    FROM fct_nutrition_per_dollar
)
