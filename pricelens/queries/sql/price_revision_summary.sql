-- The first versions and the revisions of each load day.
WITH versions AS (
    SELECT this.*, abs(100 * (this.price_usd / nullif(earlier.price_usd, 0) - 1)) AS revision
    FROM series_price_history AS this
    LEFT JOIN series_price_history AS earlier ON earlier.series_id = this.series_id
        AND earlier.month_date = this.month_date AND earlier.valid_to = this.valid_from
)
SELECT CAST(make_timestamp(epoch_us(valid_from)) AS DATE) AS load_date,
    count(*) FILTER (version_no = 1) AS new_prices,
    count(*) FILTER (version_no > 1) AS revised_prices,
    avg(revision) AS mean_abs_revision_pct, max(revision) AS max_abs_revision_pct
FROM versions
GROUP BY load_date
