-- The typed fields of every raw worksheet row.
WITH cells AS (
    SELECT loaded_at, source_file, sheet_name, row_index,
        json_text(raw_json, 'EFPG_code') AS category,
        json_text(raw_json, 'EFPG_name') AS category_text,
        json_text(raw_json, 'Metroregion_code') AS region,
        json_text(raw_json, 'Metroregion_name') AS region_text,
        json_text(raw_json, 'Year') AS year_text,
        json_text(raw_json, 'Month') AS month_text,
        json_text(raw_json, 'Unit_value_mean_wtd') AS price,
        json_text(raw_json, 'Purchase_dollars_wtd') AS spent,
        json_text(raw_json, 'Purchase_grams_wtd') AS bought,
        json_text(raw_json, 'Number_stores') AS stores,
        json_text(raw_json, 'Price_index_GEKS') AS geks,
        json_text(raw_json, 'Price_index_Laspeyres') AS laspeyres,
        json_text(raw_json, 'Price_index_Paasche') AS paasche,
        json_text(raw_json, 'Price_index_Tornqvist') AS tornqvist,
        json_text(raw_json, 'Price_index_Fisher_Ideal') AS fisher,
        json_text(raw_json, 'Price_index_CCD') AS ccd
    FROM raw_prices_fmap
)
SELECT loaded_at, source_file, sheet_name, row_index,
    contains(source_file, 'supplemental') AS is_index,
    as_integer(category) AS efpg_code, as_label(category_text) AS efpg_name,
    as_integer(region) AS region_code, as_label(region_text) AS region_name,
    as_integer(year_text) AS year, as_integer(month_text) AS month_num,
    as_decimal(price) AS mean_unit_value,
    as_decimal(spent) AS dollars, as_decimal(bought) AS grams,
    as_integer(stores) AS number_stores,
    as_decimal(geks) AS price_index_geks,
    as_decimal(laspeyres) AS price_index_laspeyres,
    as_decimal(paasche) AS price_index_paasche,
    as_decimal(tornqvist) AS price_index_tornqvist,
    as_decimal(fisher) AS price_index_fisher_ideal,
    as_decimal(ccd) AS price_index_ccd
FROM cells
