-- Each region's prices against the national ones.
SELECT regional.region_code, month_date, count(*) AS category_count,
    geomean(regional.mean_unit_value / nationwide.mean_unit_value) AS price_ratio,
    count(*) FILTER (regional.mean_unit_value > nationwide.mean_unit_value) AS dearer_count
FROM usable_prices AS regional
JOIN usable_prices AS nationwide USING (efpg_code, month_date)
WHERE regional.region_code <> 0 AND nationwide.region_code = 0
GROUP BY ALL
