-- The coefficients of each series' final model.
SELECT series AS series_id, n_months - 1 AS n_pairs, denoised(intercept) AS intercept,
    denoised(coef_prev) AS coef_prev, denoised(coef_sin) AS coef_sin,
    denoised(coef_cos) AS coef_cos
FROM series_forecasts
