-- uses: column_moments
WITH rounded AS (
    SELECT series_id, column_name, n_rows, n, round_even(1000 * (n_rows - n) / n_rows, 0) / 10 AS missing_pct,
        [round_even(CASE WHEN abs(v - floor(v) - 0.5) <= 1e-5 THEN floor(v) + 0.5 ELSE v END, 0) / 1e4
            FOR v IN [figure * 1e4 FOR figure IN [mean, std, lo, q25, q50, q75, hi]]] AS shown
    FROM column_moments)
SELECT * EXCLUDE (shown), shown[1] AS mean, shown[2] AS std, shown[3] AS min_value,
    shown[4] AS q25, shown[5] AS q50, shown[6] AS q75, shown[7] AS max_value
FROM rounded
