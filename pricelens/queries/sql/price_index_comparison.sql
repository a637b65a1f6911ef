-- The gaps between each supplemental index and the main workbook's.
WITH gaps AS (
    SELECT efpg_code, region_code,
        unnest(['laspeyres', 'paasche', 'tornqvist', 'fisher_ideal', 'geks_supp', 'ccd'])
            AS index_method,
        unnest([price_index_laspeyres, price_index_paasche, price_index_tornqvist,
            price_index_fisher_ideal, price_index_geks_supp, price_index_ccd])
            - price_index_geks AS gap
    FROM stg_prices_fmap JOIN stg_fmap_price_index USING (efpg_code, region_code, month_date)
)
SELECT efpg_code, region_code, index_method, count(*) AS month_count,
    CAST(avg(abs(gap)) AS DOUBLE) AS mean_abs_gap, min(gap) AS min_gap, max(gap) AS max_gap
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
