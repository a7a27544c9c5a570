-- uses: cells
-- Each column's extent, quartiles and central moments, the latter from a second pass.
SELECT series_id, column_name, count(*) AS n_rows, count(value) AS n, min(value) AS lo, max(value) AS hi,
    any_value(centre) AS mean, stddev_samp(value - centre) AS std,
    avg(pow(value - centre, 2)) AS m2, avg(pow(value - centre, 3)) AS m3, avg(pow(value - centre, 4)) AS m4,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    CASE WHEN n < 3 THEN NULL WHEN lo = hi THEN 0 ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skew,
    CASE WHEN n < 4 THEN NULL WHEN lo = hi THEN 0
        ELSE (n - 1) * ((n + 1) * (m4 / m2 / m2 - 3) + 6) / ((n - 2) * (n - 3)) END AS kurt,
    CASE WHEN n >= 2 THEN regr_slope(value - centre, row_index) END AS slope,
    CASE WHEN n >= 2 THEN mean + regr_intercept(value - centre, row_index) END AS intercept
FROM (SELECT *, favg(value) OVER (PARTITION BY series_id, column_name) AS centre FROM cells)
GROUP BY series_id, column_name
