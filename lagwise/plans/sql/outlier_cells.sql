-- uses: cells, column_moments
SELECT row_id, column_name, series_id, value, (value - mean) / std AS z_score
FROM cells JOIN column_moments USING (series_id, column_name) WHERE lo < hi AND abs(value - mean) > 4 * std
