-- uses: cells, column_moments
SELECT row_id, column_name, series_id, row_index, value, intercept + slope * row_index AS trend,
    value - trend AS residual
FROM cells JOIN column_moments USING (series_id, column_name)
