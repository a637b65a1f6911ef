-- Monthly Törnqvist links per region, multiplied along each unbroken run of months.
WITH winners AS (
    SELECT efpg_code, region_code, make_date(year, month_num, 1) AS month_date,
        mean_unit_value AS price, dollars
    FROM worksheet_values
    WHERE sheet_name = 'Data' AND NOT is_index
        AND mean_unit_value IS NOT NULL AND year IS NOT NULL AND month_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY efpg_code, region_code, year, month_num
        ORDER BY loaded_at DESC, source_file DESC, row_index DESC) = 1
), pairs AS (
    SELECT region_code, this.month_date, this.price / earlier.price AS relative,
        (this.dollars / sum(this.dollars) OVER basket
            + earlier.dollars / sum(earlier.dollars) OVER basket) / 2 AS share
    FROM winners AS this JOIN winners AS earlier USING (efpg_code, region_code)
    WHERE earlier.month_date = this.month_date - INTERVAL 1 MONTH
        AND this.price > 0 AND earlier.price > 0 AND this.dollars > 0 AND earlier.dollars > 0
    WINDOW basket AS (PARTITION BY region_code, this.month_date)
), links AS (
    SELECT region_code, month_date, count(relative) AS category_count,
        coalesce(product(pow(relative, share)), 1) AS link
    FROM (
        SELECT DISTINCT region_code, month_date FROM winners
        WHERE price > 0 AND dollars > 0 AND efpg_code IS NOT NULL AND region_code IS NOT NULL
    )
    LEFT JOIN pairs USING (region_code, month_date)
    GROUP BY region_code, month_date
), chains AS (
    SELECT *, max(month_date) FILTER (category_count = 0)
        OVER (PARTITION BY region_code ORDER BY month_date) AS base_month
    FROM links
)
SELECT region_code, month_date, base_month, category_count,
    100 * product(link) OVER (PARTITION BY region_code, base_month ORDER BY month_date)
        AS price_index
FROM chains
