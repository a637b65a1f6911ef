-- Each regional price with its supplemental indexes.
SELECT prices.*, price_index_laspeyres, price_index_paasche, price_index_tornqvist,
    price_index_fisher_ideal, price_index_ccd
FROM stg_prices_fmap AS prices
LEFT JOIN stg_fmap_price_index USING (efpg_code, region_code, month_date)
