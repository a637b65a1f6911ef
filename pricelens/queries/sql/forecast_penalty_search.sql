-- The backtest error of each series under each penalty.
WITH errors AS (
    SELECT series AS series_id, penalty, count(*) AS n_backtest_points, avg(ape) AS mape
    FROM backtest_points
    WHERE ape IS NOT NULL
    GROUP BY ALL
)
SELECT series_id, penalty, n_backtest_points, denoised(mape) AS mape_backtest,
    row_number() OVER (PARTITION BY series_id ORDER BY round(mape, 6), penalty::DOUBLE DESC) = 1
        AS is_best
FROM errors
