-- What becomes of each raw row in staging.
WITH outcomes AS (
    SELECT 'raw_nutrition' AS table_name, NULL AS dropped_as FROM raw_nutrition
    UNION ALL
    SELECT 'raw_prices_bls', CASE
        WHEN NOT coalesce(regexp_full_match(period, 'M(0[1-9]|1[0-2])'), false) THEN 'not_monthly'
        WHEN as_decimal(value) IS NULL THEN 'no_price' END
    FROM raw_prices_bls
    UNION ALL
    SELECT 'raw_prices_fmap', CASE
        WHEN sheet_name <> 'Data' THEN 'other_sheet'
        WHEN year IS NULL OR month_num IS NULL THEN 'no_month'
        WHEN NOT is_index AND mean_unit_value IS NULL THEN 'no_price' END
    FROM worksheet_values
), staged AS (
    SELECT 'raw_nutrition' AS table_name FROM stg_nutrition
    UNION ALL SELECT 'raw_prices_bls' FROM stg_prices_bls
    UNION ALL SELECT 'raw_prices_fmap' FROM stg_prices_fmap
    UNION ALL SELECT 'raw_prices_fmap' FROM stg_fmap_price_index
), ledger AS (
    SELECT table_name, coalesce(dropped_as, 'superseded') AS outcome, 1 AS amount FROM outcomes
    UNION ALL SELECT table_name, 'superseded', -1 FROM staged
    UNION ALL SELECT table_name, 'kept', 1 FROM staged
)
SELECT table_name, outcome, CAST(sum(amount) AS BIGINT) AS row_count
FROM ledger
GROUP BY ALL
HAVING row_count > 0
