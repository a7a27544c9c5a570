-- uses: column_moments
SELECT series_id, column_name, n, slope, intercept FROM column_moments
