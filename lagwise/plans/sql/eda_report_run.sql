-- uses: column_moments
SELECT series_id, column_name, n_rows, n, mean, std, lo AS min_value, hi AS max_value,
    skew AS skewness, kurt AS kurtosis, slope AS trend_slope
FROM column_moments
