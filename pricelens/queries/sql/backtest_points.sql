-- The out-of-sample predictions under each penalty.
SELECT fits.series, penalty, month_date, n_train, price, prev_price,
    greatest(0, intercept + coef_prev * prev_price + coef_sin * month_sin + coef_cos * month_cos)
        AS predicted,
    100 * abs(price - predicted) / nullif(abs(price), 0) AS ape,
    100 * abs(price - prev_price) / nullif(abs(price), 0) AS naive_ape
FROM ridge_fits AS fits
JOIN series_features AS points ON points.series = fits.series AND place = n_train + 1
