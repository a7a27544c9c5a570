-- uses: cells, column_moments
SELECT series_id, count(*) // 6 AS total_rows, count(*) - count(value) AS missing_cells,
    100.0::DOUBLE * missing_cells / count(*) AS missing_pct, total_rows - count(DISTINCT vals) AS duplicate_rows,
    count(*) FILTER (outlying) AS outlier_cells,
    ((missing_cells > 0)::INT + (duplicate_rows > 0)::INT
        + count(DISTINCT column_name) FILTER (outlying))::INT AS n_issues,
    n_issues = 0 AS is_valid
FROM (SELECT *, lo < hi AND abs(value - mean) > 4 * std AS outlying FROM cells
    JOIN column_moments USING (series_id, column_name))
GROUP BY series_id
