-- A fresh fit on the first n_train prices of each series, for its last seven lengths and five
-- penalties: the features are standardised and the normal equations solved by Cramer's rule.
WITH training AS (
    SELECT cut.series, cut.place AS n_train, pair.price AS y, pair.prev_price AS x1,
        pair.month_sin AS x2, pair.month_cos AS x3
    FROM series_features AS cut
    JOIN series_features AS pair ON pair.series = cut.series AND pair.place BETWEEN 2 AND cut.place
    WHERE cut.place >= greatest(12, cut.n_months - 6)
), scaled AS (
    SELECT series, n_train, y, avg(y) OVER fit AS mean_y,
        avg(x1) OVER fit AS m1, avg(x2) OVER fit AS m2, avg(x3) OVER fit AS m3,
        CASE WHEN min(x1) OVER fit < max(x1) OVER fit THEN stddev_pop(x1) OVER fit END AS s1,
        CASE WHEN min(x2) OVER fit < max(x2) OVER fit THEN stddev_pop(x2) OVER fit END AS s2,
        CASE WHEN min(x3) OVER fit < max(x3) OVER fit THEN stddev_pop(x3) OVER fit END AS s3,
        coalesce((x1 - m1) / s1, 0) AS z1, coalesce((x2 - m2) / s2, 0) AS z2,
        coalesce((x3 - m3) / s3, 0) AS z3
    FROM training
    WINDOW fit AS (PARTITION BY series, n_train)
), sums AS (
    SELECT series, n_train, mean_y, m1, m2, m3, s1, s2, s3,
        sum(z1 * z1) AS z11, sum(z2 * z2) AS z22, sum(z3 * z3) AS z33,
        sum(z1 * z2) AS b, sum(z1 * z3) AS c, sum(z2 * z3) AS e,
        sum(z1 * (y - mean_y)) AS u, sum(z2 * (y - mean_y)) AS v, sum(z3 * (y - mean_y)) AS w
    FROM scaled
    GROUP BY ALL
), systems AS (
    SELECT *, z11 + penalty::DOUBLE AS a, z22 + penalty::DOUBLE AS d, z33 + penalty::DOUBLE AS f,
        a * (d * f - e * e) - b * (b * f - e * c) + c * (b * e - d * c) AS det
    FROM (SELECT *, unnest(['0.01', '0.1', '1', '10', '100']) AS penalty FROM sums)
)
SELECT series, n_train, penalty,
    coalesce((u * (d * f - e * e) - b * (v * f - e * w) + c * (v * e - d * w)) / det / s1, 0)
        AS coef_prev,
    coalesce((a * (v * f - e * w) - u * (b * f - e * c) + c * (b * w - v * c)) / det / s2, 0)
        AS coef_sin,
    coalesce((a * (d * w - v * e) - b * (b * w - v * c) + u * (b * e - d * c)) / det / s3, 0)
        AS coef_cos,
    mean_y - coef_prev * m1 - coef_sin * m2 - coef_cos * m3 AS intercept
FROM systems
