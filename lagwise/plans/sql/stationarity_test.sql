-- uses: cells
WITH steps AS (
    SELECT *, lag(value) OVER (PARTITION BY series_id, column_name ORDER BY row_index) AS level, value - level AS step
    FROM cells),
fits AS (
    SELECT series_id, column_name, count(step) AS n, regr_slope(step, level) AS slope,
        regr_sxx(step, level) AS xx, regr_syy(step, level) AS yy
    FROM steps GROUP BY ALL)
SELECT series_id, column_name, n,
    CASE WHEN n >= 20 AND xx > 0 AND yy > slope * slope * xx
        THEN slope / sqrt((yy - slope * slope * xx) / (n - 2) / xx) END AS t_value,
    CASE WHEN n >= 20 THEN -2.86154 - 2.8903 / n - 4.234 / pow(n, 2) - 40.040 / pow(n, 3) END AS critical_value,
    t_value < critical_value AS is_stationary
FROM fits
