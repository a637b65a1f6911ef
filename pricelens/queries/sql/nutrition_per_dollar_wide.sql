-- Seven nutrients per dollar, side by side.
SELECT efpg_code, region_code, month_date, mean_unit_value,
    max(amount_per_dollar) FILTER (nutrient = ['203', 'G']) AS protein_g_per_dollar,
    max(amount_per_dollar) FILTER (nutrient = ['208', 'KCAL']) AS energy_kcal_per_dollar,
    max(amount_per_dollar) FILTER (nutrient = ['204', 'G']) AS fat_g_per_dollar,
    max(amount_per_dollar) FILTER (nutrient = ['205', 'G']) AS carbs_g_per_dollar,
    max(amount_per_dollar) FILTER (nutrient = ['291', 'G']) AS fiber_g_per_dollar,
    max(amount_per_dollar) FILTER (nutrient = ['301', 'MG']) AS calcium_mg_per_dollar,
    max(amount_per_dollar) FILTER (nutrient = ['303', 'MG']) AS iron_mg_per_dollar,
    max(nutrient_rank) FILTER (nutrient = ['203', 'G']) AS protein_rank
FROM (SELECT *, [nutrient_number, unit] AS nutrient FROM fct_nutrition_per_dollar)
GROUP BY ALL
