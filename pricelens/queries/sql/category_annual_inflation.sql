-- Yearly mean prices against the year before.
WITH yearly AS (
    SELECT efpg_code, region_code, year, count(*) AS month_count,
        CAST(avg(mean_unit_value) AS DOUBLE) AS mean_price
    FROM usable_prices
    GROUP BY ALL
), compared AS (
    SELECT this.*, 100 * (this.mean_price / earlier.mean_price - 1) AS change
    FROM yearly AS this
    LEFT JOIN yearly AS earlier ON earlier.efpg_code = this.efpg_code
        AND earlier.region_code = this.region_code AND earlier.year = this.year - 1
)
SELECT * EXCLUDE (change), denoised(change) AS yoy_pct FROM compared
