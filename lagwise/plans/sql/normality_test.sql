-- uses: column_moments
WITH scores AS (
    SELECT series_id, column_name, n, CASE WHEN n >= 8 AND lo < hi THEN n::DOUBLE END AS k,
        m3 / pow(m2, 1.5) * sqrt((k + 1) * (k + 3) / (6 * (k - 2))) AS y,
        sqrt(2 * (3 * (k * k + 27 * k - 70) * (k + 1) * (k + 3)
            / ((k - 2) * (k + 5) * (k + 7) * (k + 9)) - 1)) - 1 AS w2,
        asinh(y / sqrt(2 / (w2 - 1))) / sqrt(ln(w2) / 2) AS z1,
        (m4 / m2 / m2 - 3 * (k - 1) / (k + 1))
            / sqrt(24 * k * (k - 2) * (k - 3) / (pow(k + 1, 2) * (k + 3) * (k + 5))) AS x,
        6 * (k * k - 5 * k + 2) / ((k + 7) * (k + 9)) * sqrt(6 * (k + 3) * (k + 5) / (k * (k - 2) * (k - 3))) AS s,
        6 + 8 / s * (2 / s + sqrt(1 + 4 / (s * s))) AS a,
        (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z2
    FROM column_moments)
SELECT series_id, column_name, n, z1 * z1 + z2 * z2 AS k2, exp(-k2 / 2) AS p_value,
    CASE WHEN p_value > 0.05 THEN 'Normal' WHEN p_value <= 0.05 THEN 'Non-Normal' END AS verdict
FROM scores
